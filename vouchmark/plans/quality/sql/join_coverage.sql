WITH named AS (
    SELECT unnest(['status', 'reward', 'referrer', 'transaction', 'reward_log', 'lead']) AS link,
        unnest([user_referral_status_id::VARCHAR, referral_reward_id::VARCHAR, referrer_id, transaction_id, referral_id,
            referee_id]) AS id
    FROM (SELECT DISTINCT * FROM user_referrals)
), on_file (link, id) AS (
    SELECT 'status', id::VARCHAR FROM user_referral_statuses
    UNION SELECT 'reward', id::VARCHAR FROM referral_rewards
    UNION SELECT 'referrer', user_id FROM user_logs
    UNION SELECT 'transaction', transaction_id FROM paid_transactions
    UNION SELECT 'reward_log', user_referral_id FROM user_referral_logs
    UNION SELECT 'lead', lead_id FROM lead_log
)
SELECT coalesce(n.link, f.link) AS link,
    count(*) FILTER (n.link IS NOT NULL AND n.id IS NULL) AS null_keys,
    count(*) FILTER (n.id = f.id) AS matched,
    count(*) FILTER (n.id IS NOT NULL AND f.id IS NULL) AS orphans,
    count(*) FILTER (n.id IS NULL AND f.id IS NOT NULL) AS unused_keys
FROM named n FULL JOIN on_file f ON n.link = f.link AND n.id = f.id
GROUP BY ALL

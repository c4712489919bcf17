-- needs: parsed_reward_logs
SELECT id, user_referral_id, created_at,
    max(created_at) OVER (PARTITION BY user_referral_id ORDER BY id) AS newest_before,
    epoch_ms(newest_before) - epoch_ms(created_at) AS late_ms
FROM parsed_reward_logs
WHERE user_referral_id IS NOT NULL
QUALIFY created_at < newest_before

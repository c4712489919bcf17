-- needs: distinct_referrals, local_members, clean_payments, parsed_reward_logs, local_leads
WITH lookups AS (
    SELECT 'user_referral_statuses' AS table_name, (SELECT count(*) FROM user_referral_statuses) AS rows_read,
        created_at
    FROM (SELECT DISTINCT * FROM user_referral_statuses)
    UNION ALL
    SELECT 'referral_rewards', (SELECT count(*) FROM referral_rewards), created_at
    FROM (SELECT DISTINCT * FROM referral_rewards)
), kept AS (
    SELECT table_name, rows_read,
        TRY_CAST(regexp_extract(created_at, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,3})?)Z$', 1)
            AS TIMESTAMP) AS moment
    FROM lookups
    UNION ALL SELECT 'user_referrals', (SELECT count(*) FROM user_referrals), referral_at FROM distinct_referrals
    UNION ALL SELECT 'user_logs', (SELECT count(*) FROM user_logs), membership_expired_date FROM local_members
    UNION ALL SELECT 'paid_transactions', (SELECT count(*) FROM paid_transactions), transaction_at_local
        FROM clean_payments
    UNION ALL SELECT 'user_referral_logs', (SELECT count(*) FROM user_referral_logs), created_at FROM parsed_reward_logs
    UNION ALL SELECT 'lead_log', (SELECT count(*) FROM lead_log), created_at FROM local_leads
)
SELECT table_name, rows_read, count(*) AS rows_kept, rows_read - count(*) AS rows_removed,
    count(*) - count(moment) AS null_times, min(moment) AS first_time, max(moment) AS last_time
FROM kept
GROUP BY table_name, rows_read

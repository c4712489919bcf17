WITH times (table_name, row_id, column_name, given) AS (
    SELECT 'user_referrals', row_no, unnest(['referral_at', 'updated_at']), unnest([referral_at, updated_at])
    FROM (SELECT DISTINCT * FROM user_referrals)
    UNION ALL SELECT DISTINCT 'user_referral_statuses', id, 'created_at', created_at FROM user_referral_statuses
    UNION ALL SELECT DISTINCT 'referral_rewards', id, 'created_at', created_at FROM referral_rewards
    UNION ALL SELECT DISTINCT 'paid_transactions', row_no, 'transaction_at', transaction_at FROM paid_transactions
    UNION ALL SELECT DISTINCT 'user_referral_logs', id, 'created_at', created_at FROM user_referral_logs
    UNION ALL SELECT DISTINCT 'lead_log', id, 'created_at', created_at FROM lead_log
), zones (table_name, row_id, column_name, given) AS (
    SELECT 'user_logs', id, 'timezone_homeclub', timezone_homeclub FROM user_logs
    UNION SELECT 'paid_transactions', row_no, 'timezone_transaction', timezone_transaction FROM paid_transactions
    UNION SELECT 'lead_log', id, 'timezone_location', timezone_location FROM lead_log
), join_keys (table_name, row_id, column_name, given) AS (
    SELECT 'user_logs', id, 'user_id', user_id FROM user_logs
    UNION SELECT 'paid_transactions', row_no, 'transaction_id', transaction_id FROM paid_transactions
    UNION SELECT 'user_referral_logs', id, 'user_referral_id', user_referral_id FROM user_referral_logs
    UNION SELECT 'lead_log', id, 'lead_id', lead_id FROM lead_log
)
SELECT table_name, row_id, column_name, 'unreadable_time' AS problem, given AS bad_value
FROM times
WHERE given IS NOT NULL
    AND TRY_CAST(regexp_extract(given, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,3})?)Z$', 1)
        AS TIMESTAMP) IS NULL
UNION ALL
SELECT DISTINCT 'user_logs', id, 'membership_expired_date', 'unreadable_time', membership_expired_date
FROM user_logs
WHERE membership_expired_date IS NOT NULL
    AND TRY_CAST(regexp_extract(membership_expired_date, '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) IS NULL
UNION ALL
SELECT table_name, row_id, column_name, 'unknown_zone', given
FROM zones
WHERE given NOT IN (SELECT name FROM pg_timezone_names())
UNION ALL
SELECT table_name, row_id, column_name, 'missing_key', given FROM join_keys WHERE given IS NULL

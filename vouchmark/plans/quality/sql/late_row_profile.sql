-- needs: parsed_referrals, normalized_payments, parsed_reward_logs
WITH events (table_name, place, moment) AS (
    SELECT 'user_referrals', row_no, epoch_ms(referral_at) FROM parsed_referrals
    UNION ALL SELECT DISTINCT 'paid_transactions', row_no, epoch_ms(transaction_at) FROM normalized_payments
    UNION ALL SELECT 'user_referral_logs', id, epoch_ms(created_at) FROM parsed_reward_logs
), lags AS (
    SELECT table_name, greatest(0, max(moment) OVER (
        PARTITION BY table_name ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - moment) AS ms
    FROM events
    WHERE moment IS NOT NULL
)
SELECT table_name,
    CASE WHEN ms = 0 THEN 'in_order' WHEN ms <= 60000 THEN 'minute' WHEN ms <= 3600000 THEN 'hour'
        WHEN ms <= 86400000 THEN 'day' WHEN ms <= 604800000 THEN 'week' ELSE 'longer' END AS band,
    count(*) AS row_count, max(ms) AS max_lag_ms
FROM lags
GROUP BY ALL

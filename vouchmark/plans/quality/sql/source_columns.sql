SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS position,
    replace(lower(unnest(types)), 'varchar', 'string') AS data_type
FROM (
    SELECT 'user_referrals', list(column_name), list(column_type) FROM (DESCRIBE user_referrals)
    UNION ALL
    SELECT 'user_referral_statuses', list(column_name), list(column_type) FROM (DESCRIBE user_referral_statuses)
    UNION ALL
    SELECT 'referral_rewards', list(column_name), list(column_type) FROM (DESCRIBE referral_rewards)
    UNION ALL
    SELECT 'user_logs', list(column_name), list(column_type) FROM (DESCRIBE user_logs)
    UNION ALL
    SELECT 'paid_transactions', list(column_name), list(column_type) FROM (DESCRIBE paid_transactions)
    UNION ALL
    SELECT 'user_referral_logs', list(column_name), list(column_type) FROM (DESCRIBE user_referral_logs)
    UNION ALL
    SELECT 'lead_log', list(column_name), list(column_type) FROM (DESCRIBE lead_log)
) AS layouts (table_name, names, types)

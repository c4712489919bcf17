SELECT 'user_referrals' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_referrals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'user_referral_statuses' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_referral_statuses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'referral_rewards' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM referral_rewards)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'user_logs' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_logs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'paid_transactions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM paid_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'user_referral_logs' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_referral_logs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'lead_log' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM lead_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))

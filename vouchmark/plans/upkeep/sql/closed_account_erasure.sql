-- needs: referral_report, member_snapshot
WITH details AS (
    SELECT 'user_logs' AS table_name, 'name' AS column_name, user_id AS id, name AS value FROM user_logs
    UNION ALL SELECT 'user_logs', 'phone_number', user_id, phone_number FROM user_logs
    UNION ALL SELECT 'user_referrals', 'referee_name', referee_id, referee_name FROM user_referrals
    UNION ALL SELECT 'user_referrals', 'referee_phone', referee_id, referee_phone FROM user_referrals
    UNION ALL SELECT 'referral_updates', 'referee_name', referee_id, referee_name FROM referral_updates
    UNION ALL SELECT 'referral_updates', 'referee_phone', referee_id, referee_phone FROM referral_updates
    UNION ALL SELECT 'referral_report', 'referee_name', referee_id, referee_name FROM referral_report
    UNION ALL SELECT 'referral_report', 'referee_phone', referee_id, referee_phone FROM referral_report
    UNION ALL SELECT 'referral_report', 'referrer_name', referrer_id, referrer_name FROM referral_report
    UNION ALL SELECT 'referral_report', 'referrer_phone_number', referrer_id, referrer_phone_number FROM referral_report
), listed (table_name, column_name) AS (
    VALUES ('user_logs', 'name'), ('user_logs', 'phone_number'),
        ('user_referrals', 'referee_name'), ('user_referrals', 'referee_phone'),
        ('referral_updates', 'referee_name'), ('referral_updates', 'referee_phone'),
        ('referral_report', 'referee_name'), ('referral_report', 'referee_phone'),
        ('referral_report', 'referrer_name'), ('referral_report', 'referrer_phone_number')
)
SELECT l.table_name, l.column_name, count(d.table_name) AS row_count,
    count(value) FILTER (is_deleted) AS erased_values, count(value) FILTER (is_deleted IS NOT TRUE) AS kept_values
FROM listed l
LEFT JOIN details d ON d.table_name = l.table_name AND d.column_name = l.column_name
LEFT JOIN member_snapshot ON user_id = id
GROUP BY ALL

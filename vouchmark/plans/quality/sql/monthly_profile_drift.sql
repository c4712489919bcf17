-- needs: parsed_referrals
WITH cells AS (
    SELECT * FROM (
        SELECT date_trunc('month', p.referral_at) AS month_start, r.* EXCLUDE (row_no, referral_id, referral_at)
        FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM user_referrals) r JOIN parsed_referrals p USING (referral_id)
        WHERE p.referral_at IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
), months AS (
    SELECT month_start, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count
    FROM cells
    GROUP BY ALL
)
SELECT strftime(m.month_start, '%Y-%m') AS referral_month, m.* EXCLUDE (month_start),
    m.null_count / m.row_count AS null_share, b.null_count / b.row_count AS previous_null_share,
    (20 * abs(m.null_count * b.row_count - b.null_count * m.row_count) > m.row_count * b.row_count) IS TRUE AS jumped
FROM months m
LEFT JOIN months b ON b.column_name = m.column_name AND b.month_start + INTERVAL 1 MONTH = m.month_start

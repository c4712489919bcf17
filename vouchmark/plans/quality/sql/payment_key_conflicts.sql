-- needs: clean_payments
SELECT transaction_id, count(*) AS versions,
    first(transaction_status ORDER BY row_no) AS first_status, last(transaction_status ORDER BY row_no) AS last_status,
    any_value(citing) AS referrals, any_value(citing) * (count(*) - 1) AS extra_report_rows
FROM (
    SELECT *, (SELECT count(DISTINCT referral_id) FROM user_referrals r WHERE r.transaction_id = p.transaction_id)
        AS citing
    FROM clean_payments p
)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1

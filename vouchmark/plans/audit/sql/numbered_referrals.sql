SELECT *, 100 + row_number() OVER (ORDER BY row_no, referral_id) AS referral_no
FROM (SELECT DISTINCT referral_id, row_no FROM user_referrals)

SELECT DISTINCT phone_number, user_id, count(DISTINCT user_id) OVER phone AS accounts,
    arg_min(user_id, id) OVER phone AS first_user_id,
    (SELECT count(DISTINCT referral_id) FROM user_referrals WHERE referrer_id = user_id) AS referrals
FROM user_logs
WHERE phone_number IS NOT NULL AND user_id IS NOT NULL
WINDOW phone AS (PARTITION BY phone_number)
QUALIFY accounts > 1

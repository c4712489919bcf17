-- needs: parsed_referrals
SELECT referee_phone, count(*) AS referrals, count(DISTINCT referee_id) AS referees,
    count(DISTINCT referrer_id) AS referrers, min(referral_at) AS first_at, max(referral_at) AS last_at,
    (SELECT count(DISTINCT user_id) FROM user_logs WHERE phone_number = referee_phone) AS member_accounts
FROM parsed_referrals
WHERE referee_phone IS NOT NULL
GROUP BY referee_phone
HAVING referees > 1

-- needs: parsed_referrals
SELECT referral_id, referrer_id, referral_at, count(*) OVER last_hour AS referrals_in_hour,
    min(referral_at) OVER last_hour AS hour_first_at
FROM parsed_referrals
WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
WINDOW last_hour AS (PARTITION BY referrer_id ORDER BY referral_at RANGE INTERVAL 60 MINUTES PRECEDING)
QUALIFY referrals_in_hour >= 5

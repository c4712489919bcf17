-- needs: parsed_referrals
SELECT referral_id, referee_id, referrer_id, row_number() OVER claims AS claim_no,
    first_value(referrer_id) OVER claims AS credited_referrer_id,
    (referrer_id <> credited_referrer_id) IS TRUE AS other_referrer,
    epoch_ms(referral_at) - epoch_ms(first_value(referral_at) OVER claims) AS ms_after_first
FROM parsed_referrals
WHERE referee_id IS NOT NULL
WINDOW claims AS (PARTITION BY referee_id ORDER BY referral_at NULLS LAST, referral_id)
QUALIFY count(*) OVER (PARTITION BY referee_id) > 1

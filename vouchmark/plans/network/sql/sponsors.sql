-- needs: parsed_referrals
SELECT referee_id AS person_id, first(referrer_id ORDER BY referral_at NULLS LAST, referral_id) AS sponsor_id
FROM parsed_referrals
WHERE referrer_id <> referee_id
GROUP BY referee_id

-- needs: judged_referrals
SELECT referrer_id, referrer_homeclub, count(*) AS referrals,
    count(*) FILTER (referral_status = 'Berhasil') AS successful,
    count(*) FILTER (NOT is_valid) AS invalid, invalid / referrals AS invalid_rate,
    coalesce(sum(num_reward_days), 0) AS reward_days,
    coalesce(sum(num_reward_days) FILTER (NOT is_valid), 0) AS invalid_reward_days,
    min(referral_at) AS first_referral_at, max(referral_at) AS last_referral_at
FROM judged_referrals
WHERE referrer_id IS NOT NULL
GROUP BY referrer_id, referrer_homeclub

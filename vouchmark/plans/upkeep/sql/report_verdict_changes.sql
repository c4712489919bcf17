-- needs: judged_referrals, refreshed_referrals
SELECT referral_id,
    CASE WHEN o.is_valid IS NULL THEN 'added' WHEN o.is_valid > n.is_valid THEN 'became_invalid'
        WHEN o.is_valid < n.is_valid THEN 'became_valid' ELSE 'edited' END AS change,
    o.referral_status AS old_status, n.referral_status AS new_status, o.num_reward_days AS old_reward_days,
    n.num_reward_days AS new_reward_days, o.is_valid AS old_valid, n.is_valid AS new_valid
FROM refreshed_referrals n LEFT JOIN judged_referrals o USING (referral_id)
WHERE old_status IS DISTINCT FROM new_status OR old_reward_days IS DISTINCT FROM new_reward_days
    OR old_valid IS DISTINCT FROM new_valid

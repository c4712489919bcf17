-- needs: judged_referrals
SELECT referral_id, referrer_id, row_number() OVER entries AS entry_no, referral_at, num_reward_days AS reward_days,
    sum(num_reward_days) OVER entries AS running_days,
    CASE WHEN running_days <= DATE '9999-12-31' - membership_expired_date::DATE
        THEN membership_expired_date::DATE + running_days::INTEGER END AS extended_expiry
FROM judged_referrals
WHERE is_valid AND num_reward_days > 0
WINDOW entries AS (PARTITION BY referrer_id ORDER BY referral_at, referral_id)

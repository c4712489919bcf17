-- needs: judged_rows
SELECT referral_id, referral_at, referrer_id, referrer_name, referrer_homeclub, membership_expired_date,
    referral_status, num_reward_days, transaction_id, bool_and(is_business_logic_valid) AS is_valid
FROM judged_rows
GROUP BY ALL

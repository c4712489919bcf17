-- needs: judged_referrals, parsed_reward_logs
WITH granted AS (
    SELECT user_referral_id AS referral_id, count(*) AS times, min(created_at) AS first_granted_at,
        any_value(source_transaction_id) AS granted_for
    FROM parsed_reward_logs
    WHERE is_reward_granted AND user_referral_id IS NOT NULL
    GROUP BY 1
), referrals AS (
    SELECT *, (is_valid AND num_reward_days > 0) IS TRUE AS due FROM judged_referrals
)
SELECT referral_id,
    CASE WHEN due IS NULL THEN 'unknown_referral' WHEN NOT due THEN 'not_due' WHEN times IS NULL THEN 'missing_grant'
        WHEN times > 1 THEN 'granted_twice' WHEN granted_for = transaction_id THEN 'settled'
        ELSE 'wrong_transaction' END AS outcome,
    coalesce(times, 0) AS grants, first_granted_at, num_reward_days
FROM referrals FULL JOIN granted USING (referral_id)
WHERE due OR times > 0

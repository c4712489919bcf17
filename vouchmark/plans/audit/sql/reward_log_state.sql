-- needs: parsed_reward_logs
SELECT user_referral_id, arg_max(created_at, id) AS created_at, max(created_at) AS latest_created_at,
    coalesce(bool_or(is_reward_granted), false) AS is_reward_granted, count(*) AS log_rows
FROM parsed_reward_logs
WHERE user_referral_id IS NOT NULL
GROUP BY user_referral_id

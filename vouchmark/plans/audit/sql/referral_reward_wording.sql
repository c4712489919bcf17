-- needs: judged_rows
SELECT DISTINCT referral_id, referral_reward_id, reward_value, num_reward_days FROM judged_rows

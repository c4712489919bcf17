-- needs: reward_log_state
SELECT user_referral_id, is_reward_granted FROM reward_log_state

-- needs: reward_log_state
SELECT user_referral_id, created_at FROM reward_log_state

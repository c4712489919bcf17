-- needs: judged_rows
SELECT DISTINCT referral_id, last_log_at_utc, is_reward_granted FROM judged_rows

-- needs: judged_rows
SELECT referral_id, timezone_homeclub, timezone_transaction, referral_source_category, is_deleted, is_reward_granted
FROM judged_rows

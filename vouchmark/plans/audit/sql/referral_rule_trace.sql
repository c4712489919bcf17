-- needs: judged_rows
SELECT referral_details_id, referral_id, has_reward, is_successful, is_pending_or_failed, has_transaction, is_paid,
    is_new, is_not_deleted, is_reward_granted, membership_valid, transaction_after_referral, same_month,
    transaction_before_referral, rule, is_business_logic_valid
FROM judged_rows

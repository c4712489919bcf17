-- needs: judged_rows
SELECT referral_details_id, referral_id, referral_source, referral_source_category, referral_at, referrer_id,
    referrer_name, referrer_phone_number, referrer_homeclub, referee_id, referee_name, referee_phone, referral_status,
    num_reward_days, transaction_id, transaction_status, transaction_at, transaction_location, transaction_type,
    updated_at, reward_granted_at, is_business_logic_valid
FROM judged_rows

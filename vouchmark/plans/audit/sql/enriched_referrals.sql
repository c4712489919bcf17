-- needs: referral_report, judged_rows
SELECT r.* EXCLUDE (referral_details_id, is_business_logic_valid), membership_expired_date, is_deleted,
    is_reward_granted
FROM referral_report r JOIN judged_rows USING (referral_details_id)

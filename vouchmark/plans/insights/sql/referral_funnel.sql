-- needs: judged_rows
SELECT referral_source, referral_source_category, count(DISTINCT referral_id) AS referred,
    count(DISTINCT referral_id) FILTER (has_transaction) AS with_transaction,
    count(DISTINCT referral_id) FILTER (payment_found) AS payment_found,
    count(DISTINCT referral_id) FILTER (is_paid AND is_new) AS paid_new,
    count(DISTINCT referral_id) FILTER (is_paid AND is_new AND is_successful) AS successful,
    count(DISTINCT referral_id) FILTER (is_paid AND is_new AND is_successful AND has_reward) AS rewarded,
    count(DISTINCT referral_id) FILTER (is_paid AND is_new AND is_successful AND has_reward AND is_reward_granted)
        AS granted,
    granted / referred AS conversion
FROM judged_rows
GROUP BY referral_source, referral_source_category

-- needs: judged_rows
SELECT coalesce(referral_month, 'unknown') AS referral_month, count(*) AS report_rows,
    count(DISTINCT referral_id) AS referrals, count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows,
    min(referral_details_id) AS min_details_id, max(referral_details_id) AS max_details_id
FROM judged_rows
GROUP BY ALL

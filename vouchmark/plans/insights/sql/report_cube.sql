-- needs: judged_rows
SELECT grouping(referrer_homeclub, referral_source_category, referral_month)::INTEGER AS rolled_up,
    referrer_homeclub, referral_source_category, referral_month, count(*) AS report_rows,
    count(*) FILTER (NOT is_business_logic_valid) AS invalid_rows, count(DISTINCT referrer_id) AS referrers,
    coalesce(sum(num_reward_days), 0) AS reward_days
FROM judged_rows
GROUP BY CUBE (referrer_homeclub, referral_source_category, referral_month)
HAVING count(*) > 0

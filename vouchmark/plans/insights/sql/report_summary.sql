-- needs: judged_rows
WITH cells AS (
    SELECT is_business_logic_valid AS passes, coalesce(num_reward_days, 0) AS claimed,
        unnest(['all', 'referral_status', 'referral_source', 'referral_source_category', 'referrer_homeclub',
            'transaction_location', 'transaction_type', 'referral_month']) AS dimension,
        unnest([NULL, referral_status, referral_source, referral_source_category, referrer_homeclub,
            transaction_location, transaction_type, referral_month]) AS dimension_value
    FROM judged_rows
)
SELECT dimension, dimension_value, count(*) AS report_rows, count(*) FILTER (passes) AS valid_rows,
    count(*) FILTER (NOT passes) AS invalid_rows, sum(claimed) AS reward_days,
    sum(CASE WHEN passes THEN 0 ELSE claimed END) AS invalid_reward_days
FROM cells
GROUP BY ALL

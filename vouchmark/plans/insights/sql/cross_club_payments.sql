-- needs: judged_rows
WITH flows AS (
    SELECT upper(trim(referrer_homeclub, ' ')) AS from_club, upper(trim(transaction_location, ' ')) AS to_club,
        count(*) AS report_rows, coalesce(sum(num_reward_days) FILTER (is_business_logic_valid), 0) AS valid_reward_days
    FROM judged_rows
    WHERE is_paid AND referrer_homeclub IS NOT NULL AND transaction_location IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, f.valid_reward_days - coalesce(back.valid_reward_days, 0) AS net_reward_days,
    f.report_rows / sum(f.report_rows) OVER (PARTITION BY f.from_club) AS share
FROM flows f LEFT JOIN flows back ON back.from_club = f.to_club AND back.to_club = f.from_club

-- needs: judged_rows
WITH dated AS (
    SELECT referrer_homeclub, referral_at::DATE AS referral_day, is_business_logic_valid AS passes
    FROM judged_rows
    WHERE referrer_homeclub IS NOT NULL AND referral_at IS NOT NULL
), calendar AS (
    SELECT referrer_homeclub,
        unnest(generate_series(min(referral_day), max(referral_day), INTERVAL 1 DAY))::DATE AS referral_day
    FROM dated
    GROUP BY referrer_homeclub
), counts AS (
    SELECT referrer_homeclub, referral_day, count(passes) AS report_rows, count(*) FILTER (NOT passes) AS invalid_rows
    FROM calendar LEFT JOIN dated USING (referrer_homeclub, referral_day)
    GROUP BY ALL
)
SELECT *, (sum(report_rows) OVER last_week)::BIGINT AS rows_7d,
    sum(invalid_rows) OVER last_week / nullif(rows_7d, 0) AS invalid_rate_7d
FROM counts
WINDOW last_week AS (PARTITION BY referrer_homeclub ORDER BY referral_day ROWS 6 PRECEDING)

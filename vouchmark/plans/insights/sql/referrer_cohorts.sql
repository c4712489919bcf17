-- needs: parsed_referrals
WITH dated AS (
    SELECT referrer_id, date_trunc('month', referral_at) AS month_start,
        min(month_start) OVER (PARTITION BY referrer_id) AS cohort
    FROM parsed_referrals
    WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT referrer_id) AS cohort_size FROM dated GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month_start)::INTEGER AS months_since,
    cohort_size, count(DISTINCT referrer_id) AS active_referrers, count(*) AS referrals,
    active_referrers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort, month_start, cohort_size

-- needs: judged_rows
WITH waiting AS (
    SELECT referral_id, referrer_homeclub AS homeclub, bool_or(is_paid) AS paid,
        (epoch_ms((SELECT max(referral_at_utc) FROM judged_rows)) - epoch_ms(min(referral_at_utc)))
            // 86400000 AS age_days
    FROM judged_rows
    WHERE referral_status = 'Menunggu'
    GROUP BY 1, 2
)
SELECT homeclub,
    CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30'
        WHEN age_days <= 90 THEN '31-90' ELSE '91+' END AS age_band,
    count(*) AS pending, count(*) FILTER (paid) AS already_paid, max(age_days) AS oldest_days
FROM waiting
GROUP BY ALL

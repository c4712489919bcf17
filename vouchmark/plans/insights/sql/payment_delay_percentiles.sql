-- needs: parsed_referrals, normalized_payments
WITH delays AS (
    SELECT referral_source, min(epoch_ms(transaction_at) - epoch_ms(referral_at)) AS delay
    FROM parsed_referrals JOIN normalized_payments USING (transaction_id)
    WHERE transaction_status = 'Paid'
    GROUP BY referral_id, referral_source
    HAVING delay IS NOT NULL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY referral_source ORDER BY delay)
        // count(*) OVER (PARTITION BY referral_source)
        AS reached
    FROM delays
)
SELECT referral_source, count(*) AS referrals, count(*) FILTER (delay < 0) AS paid_before,
    min(delay) FILTER (reached >= 50) AS p50_ms, min(delay) FILTER (reached >= 90) AS p90_ms,
    min(delay) FILTER (reached >= 99) AS p99_ms, avg(delay) AS mean_ms
FROM ranked
GROUP BY referral_source

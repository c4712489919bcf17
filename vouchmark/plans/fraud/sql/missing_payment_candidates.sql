-- needs: parsed_referrals, normalized_payments, member_snapshot
WITH orphans AS (
    SELECT referral_id, referral_at, homeclub
    FROM parsed_referrals ANTI JOIN paid_transactions USING (transaction_id)
    LEFT JOIN member_snapshot ON user_id = referrer_id
    WHERE transaction_id IS NOT NULL
), unclaimed AS (
    SELECT * FROM normalized_payments ANTI JOIN user_referrals USING (transaction_id) WHERE transaction_id IS NOT NULL
)
SELECT referral_id, homeclub, transaction_id AS candidate_transaction_id,
    epoch_ms(transaction_at) - epoch_ms(referral_at) AS gap_ms
FROM orphans
LEFT JOIN unclaimed ON transaction_location = homeclub
    AND abs(epoch_ms(transaction_at) - epoch_ms(referral_at)) <= 1800000
QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY abs(gap_ms), gap_ms DESC, transaction_id) = 1

-- needs: parsed_referrals, clean_payments
SELECT referral_id, transaction_id, transaction_status, transaction_type, transaction_at_utc, transaction_location,
    timezone_transaction
FROM parsed_referrals LEFT JOIN clean_payments USING (transaction_id)

-- needs: normalized_payments
SELECT min(row_no) AS row_no, transaction_id, transaction_status, transaction_at AS transaction_at_utc,
    coalesce(timezone(timezone_transaction, timezone('UTC', transaction_at)), transaction_at) AS transaction_at_local,
    transaction_location, timezone_transaction, transaction_type, count(*) AS copies
FROM normalized_payments
GROUP BY ALL

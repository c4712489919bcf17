-- needs: normalized_payments
SELECT row_no, epoch_ms(transaction_at) AS epoch_ms, transaction_at AS utc FROM normalized_payments

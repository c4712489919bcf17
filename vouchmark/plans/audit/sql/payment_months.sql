-- needs: judged_rows
SELECT referral_id, referral_at, transaction_at, same_month FROM judged_rows

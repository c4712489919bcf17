-- needs: judged_rows
SELECT DISTINCT referral_id, user_referral_status_id, referral_status FROM judged_rows

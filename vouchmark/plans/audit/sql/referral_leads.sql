-- needs: judged_rows
SELECT DISTINCT referral_id, referee_id, lead_category FROM judged_rows

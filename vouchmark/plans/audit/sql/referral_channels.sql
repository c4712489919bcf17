-- needs: judged_rows
SELECT DISTINCT referral_id, referral_source, lead_category, referral_source_category FROM judged_rows

-- needs: referral_report
SELECT * EXCLUDE (referral_details_id) FROM referral_report

-- needs: referral_versions
SELECT * EXCLUDE (row_no)
FROM referral_versions
QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY updated_at DESC NULLS LAST, export_date IS NULL,
    row_no DESC) = 1

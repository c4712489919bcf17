SELECT * EXCLUDE (export_date)
FROM (SELECT * FROM user_referrals UNION ALL BY NAME SELECT * FROM referral_updates)
QUALIFY 1 = row_number() OVER (PARTITION BY referral_id ORDER BY
    TRY_CAST(regexp_extract(updated_at, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,3})?)Z$', 1)
        AS TIMESTAMP) DESC NULLS LAST,
    export_date IS NULL, row_no DESC)

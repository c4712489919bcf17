SELECT id, created_at,
    TRY_CAST(regexp_extract(created_at, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,3})?)Z$', 1)
        AS TIMESTAMP) AS parsed
FROM user_referral_logs

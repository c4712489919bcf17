SELECT id, membership_expired_date,
    TRY_CAST(regexp_extract(membership_expired_date, '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS parsed
FROM user_logs

SELECT DISTINCT * REPLACE (
    TRY_CAST(regexp_extract(membership_expired_date, '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS membership_expired_date,
    CASE WHEN timezone_homeclub IN (SELECT name FROM pg_timezone_names()) THEN timezone_homeclub END
        AS timezone_homeclub)
FROM user_logs

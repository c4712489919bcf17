-- needs: parsed_members
WITH filled AS (
    SELECT id, user_id, last_value(homeclub IGNORE NULLS) OVER so_far AS homeclub,
        (last_value(membership_expired_date IGNORE NULLS) OVER so_far)::DATE AS membership_expired_date,
        last_value(is_deleted IGNORE NULLS) OVER so_far AS is_deleted
    FROM parsed_members
    WHERE user_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY id)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id)
        - row_number() OVER (PARTITION BY user_id, homeclub, membership_expired_date, is_deleted ORDER BY id) AS island
    FROM filled
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(id)) AS version_no, homeclub,
    membership_expired_date, is_deleted, min(id) AS first_id, max(id) AS last_id, count(*) AS log_rows,
    max(id) = max(max(id)) OVER (PARTITION BY user_id) AS is_current
FROM islands
GROUP BY user_id, homeclub, membership_expired_date, is_deleted, island

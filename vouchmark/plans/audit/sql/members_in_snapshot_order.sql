-- needs: local_members
SELECT id, user_id, membership_expired_date, timezone_homeclub
FROM local_members
ORDER BY membership_expired_date NULLS LAST, id

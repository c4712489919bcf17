-- needs: local_members
SELECT user_id, arg_max(COLUMNS(* EXCLUDE (id, user_id, place)), place)
FROM (SELECT *, row_number() OVER (ORDER BY membership_expired_date NULLS LAST, id) AS place FROM local_members)
WHERE user_id IS NOT NULL
GROUP BY user_id

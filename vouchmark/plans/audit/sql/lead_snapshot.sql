-- needs: local_leads
SELECT lead_id, arg_max(COLUMNS(* EXCLUDE (id, lead_id, place)), place)
FROM (SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS place FROM local_leads)
WHERE lead_id IS NOT NULL
GROUP BY lead_id

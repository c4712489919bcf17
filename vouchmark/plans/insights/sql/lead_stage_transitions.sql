-- needs: parsed_leads
WITH stays AS (
    SELECT * FROM parsed_leads
    WHERE lead_id IS NOT NULL AND current_status IS NOT NULL AND created_at IS NOT NULL
    QUALIFY current_status IS DISTINCT FROM lag(current_status) OVER (PARTITION BY lead_id ORDER BY created_at, id)
), steps AS (
    SELECT lead_id, current_status AS from_status, lead(current_status) OVER onward AS to_status,
        epoch_ms(lead(created_at) OVER onward) - epoch_ms(created_at) AS ms
    FROM stays
    WINDOW onward AS (PARTITION BY lead_id ORDER BY created_at, id)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT lead_id) AS leads, avg(ms) / 3600000 AS mean_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status

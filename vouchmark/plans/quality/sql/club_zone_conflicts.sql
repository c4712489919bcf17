-- needs: parsed_members, normalized_payments, parsed_leads
WITH sightings (club, zone_name) AS (
    SELECT homeclub, timezone_homeclub FROM parsed_members
    UNION ALL SELECT transaction_location, timezone_transaction FROM (SELECT DISTINCT * FROM normalized_payments)
    UNION ALL SELECT preferred_location, timezone_location FROM parsed_leads
), counts AS (
    SELECT upper(trim(club, ' ')) AS club, zone_name, count(*) AS row_count FROM sightings GROUP BY 1, 2
)
SELECT *,
    first_value(zone_name) OVER (PARTITION BY club ORDER BY zone_name IS NULL, row_count DESC, zone_name) AS usual_zone,
    (zone_name <> usual_zone) IS TRUE AS is_conflict
FROM counts
WHERE club <> ''

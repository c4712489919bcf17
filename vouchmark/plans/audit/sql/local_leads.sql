-- needs: parsed_leads
SELECT * REPLACE (coalesce(timezone(timezone_location, timezone('UTC', created_at)), created_at) AS created_at)
FROM parsed_leads

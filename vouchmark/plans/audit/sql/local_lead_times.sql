-- needs: parsed_leads, local_leads
SELECT id, p.created_at, p.timezone_location, l.created_at AS local_time
FROM lead_log JOIN parsed_leads p USING (id) JOIN local_leads l USING (id)

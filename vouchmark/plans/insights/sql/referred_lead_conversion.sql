-- needs: lead_snapshot
SELECT preferred_location, source_category, referred, count(*) AS leads,
    count(*) FILTER (current_status = 'Won') AS won,
    count(*) FILTER (current_status = 'Lost') AS lost, won / nullif(won + lost, 0) AS win_rate
FROM (SELECT *, (lead_id IN (SELECT referee_id FROM user_referrals)) IS TRUE AS referred FROM lead_snapshot)
GROUP BY preferred_location, source_category, referred

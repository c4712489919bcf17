-- needs: sponsors, referral_lineage
WITH RECURSIVE ancestors (person_id, steps) AS (
    SELECT sponsor_id, 1::BIGINT FROM referral_lineage WHERE generation > 0
    UNION ALL
    SELECT sponsor_id, steps + 1 FROM ancestors JOIN sponsors USING (person_id)
)
SELECT person_id, count(*) FILTER (steps = 1) AS direct_referees, count(*) AS downline, max(steps) AS depth
FROM ancestors
GROUP BY person_id

-- needs: sponsors
WITH RECURSIVE rooted (person_id, root_id, generation) AS (
    SELECT DISTINCT sponsor_id, sponsor_id, 0::BIGINT FROM sponsors
        WHERE sponsor_id NOT IN (SELECT person_id FROM sponsors)
    UNION ALL
    SELECT s.person_id, root_id, generation + 1 FROM sponsors s JOIN rooted r ON s.sponsor_id = r.person_id
)
SELECT person_id, sponsor_id, root_id, generation FROM sponsors FULL JOIN rooted USING (person_id)

-- needs: judged_rows
WITH pairs AS (
    SELECT rule AS deciding_rule, unnest(CASE WHEN rule = 'D' THEN ['D'] ELSE fitting END) AS fitting_rule
    FROM judged_rows
)
SELECT deciding_rule, fitting_rule, count(*) AS report_rows,
    count(*) / (SELECT count(*) FROM judged_rows WHERE rule = deciding_rule) AS share,
    deciding_rule LIKE 'V%' AND fitting_rule LIKE 'I%' AS hides_invalid
FROM pairs
GROUP BY deciding_rule, fitting_rule

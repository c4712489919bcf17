-- needs: export_fields
WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS position,
        unnest(fields) AS field
    FROM export_fields
    WHERE line_text <> ''
), matched AS (
    SELECT h.file_name, h.position, h.field AS column_name, c.field,
        CASE WHEN c.field NOT IN ('', 'null', 'NULL', 'NA', 'N/A', 'NaN', 'None') THEN c.field END AS given
    FROM cells h
    LEFT JOIN cells c ON (c.file_name, c.width, c.position) = (h.file_name, h.width, h.position) AND c.line_no > 1
    WHERE h.line_no = 1
)
SELECT file_name, position, column_name,
    CASE WHEN bool_and(regexp_full_match(given, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(given, '-?\d+(\.\d+)?([eE][-+]?\d+)?')) THEN 'double'
        WHEN bool_and(lower(given) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(given) AS present_values, count(field) - count(given) AS missing_values
FROM matched
GROUP BY ALL

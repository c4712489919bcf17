-- needs: source_columns, source_cells
WITH counts AS (
    SELECT table_name, column_name, value, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
    FROM source_cells JOIN source_columns USING (table_name, column_name)
    WHERE data_type = 'string'
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, value)::INTEGER AS place,
    value, row_count, share
FROM counts
WHERE value IS NOT NULL
QUALIFY place <= 5

-- needs: source_columns, source_cells
SELECT table_name, column_name, position, data_type,
    count(c.table_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM source_columns LEFT JOIN source_cells c USING (table_name, column_name)
GROUP BY ALL

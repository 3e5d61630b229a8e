WITH judged AS (
    SELECT line_id,
        bool_or(value IS NULL AND (raw_value IS NOT NULL OR column_name = key_column)) AS bad_value
    FROM csv_values JOIN entities ON table_name = source_name
    GROUP BY line_id
)
SELECT source_name, file_name, count(*) FILTER (NOT blank) AS rows_read,
    count(*) FILTER (NOT bad_value AND len(fields) = len(names)) AS rows_written,
    count(*) FILTER (NOT blank AND (bad_value OR len(fields) <> len(names))) AS rows_rejected,
    rows_read = rows_written + rows_rejected AS balanced
FROM csv_lines LEFT JOIN judged USING (line_id)
WHERE source_name IN (SELECT table_name FROM entities WHERE NOT core)
GROUP BY source_name, file_name

SELECT source_name, column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (is_int) THEN 'int'
        WHEN count(*) FILTER (is_bigint) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')) THEN 'double'
        WHEN count(*) FILTER (is_date) THEN 'date'
        WHEN count(*) FILTER (is_timestamp OR is_date) THEN 'timestamp'
        WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(value) AS value_count
FROM csv_cells
GROUP BY source_name, column_name

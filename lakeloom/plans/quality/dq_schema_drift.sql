WITH delivered AS (
    SELECT DISTINCT source_name, file_name, header_text, list_distinct([lower(name) FOR name IN names]) AS present
    FROM csv_lines JOIN entities ON table_name = source_name AND NOT core
), registry AS (
    SELECT table_name AS source_name, list(column_name) AS declared FROM declared_columns GROUP BY ALL
), retyped AS (
    SELECT source_name, file_name, header_text, list(column_name ORDER BY column_name) AS names
    FROM (
        SELECT source_name, file_name, header_text, column_name
        FROM csv_values
        GROUP BY ALL
        HAVING count(raw_value) - count(value) > count(raw_value) / 2
    )
    GROUP BY ALL
), findings AS (
    SELECT source_name, file_name, header_text,
        list_sort([name FOR name IN declared IF NOT list_contains(present, name)]) AS missing_columns,
        list_sort([name FOR name IN present IF NOT list_contains(declared, name)]) AS added_columns,
        coalesce(names, []) AS retyped_columns
    FROM delivered JOIN registry USING (source_name) LEFT JOIN retyped USING (source_name, file_name, header_text)
)
SELECT *,
    CASE
        WHEN len(missing_columns) + len(retyped_columns) > 0 THEN 'fail'
        WHEN added_columns = [] THEN 'pass'
        WHEN added_columns = ['source_system_cd'] THEN 'approved'
        ELSE 'fail'
    END AS verdict
FROM findings

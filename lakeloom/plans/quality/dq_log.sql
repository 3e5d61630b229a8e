WITH checked AS (
    SELECT table_name, load_dt,
        key IS NULL OR EXISTS (
            SELECT 1 FROM relationships WHERE child_table = table_name AND (doc ->> child_column) IS NULL
        ) AS incomplete,
        doc IN (SELECT doc FROM overlong_rows) AS overlong,
        key IS NOT NULL AND row_number() OVER (PARTITION BY table_name, key ORDER BY load_dt) > 1 AS repeated
    FROM core_rows
)
SELECT table_name, load_dt, rule_id, 'Record' AS rule_level, if(rule_id = 'ENG_DQ_R05', 'High', 'Critical') AS severity,
    count(*) AS rows_checked, count(*) FILTER (failed) AS rows_failed, NOT bool_or(failed) AS passed
FROM (
    SELECT table_name, load_dt, unnest(['ENG_DQ_R01', 'ENG_DQ_R02', 'ENG_DQ_R05']) AS rule_id,
        unnest([incomplete, overlong, repeated]) AS failed
    FROM checked
)
GROUP BY table_name, load_dt, rule_id

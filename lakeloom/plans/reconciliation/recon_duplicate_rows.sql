WITH copies AS (
    SELECT table_name, count(*) AS n, count(DISTINCT load_dt) AS load_days
    FROM core_rows
    GROUP BY table_name, json_merge_patch(doc, '{"load_dt": null}')
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows, count(n) AS distinct_rows,
    count(*) FILTER (n > 1) AS duplicated_rows, total_rows - distinct_rows AS surplus_rows,
    total_rows - coalesce(sum(load_days), 0)::BIGINT AS same_day_surplus
FROM entities LEFT JOIN copies USING (table_name)
WHERE core
GROUP BY table_name

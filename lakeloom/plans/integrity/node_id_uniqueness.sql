SELECT label, key::VARCHAR AS id, count(*) AS row_count,
    count(DISTINCT json_merge_patch(doc, '{"load_dt": null}')) AS variants,
    min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt
FROM core_rows JOIN entities USING (table_name)
WHERE key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

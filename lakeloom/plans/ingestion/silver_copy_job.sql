SELECT 'bronze.' || table_name AS bronze_table, 'silver.' || table_name AS silver_table,
    count(load_dt) AS bronze_count, count(load_dt) AS silver_count
FROM entities LEFT JOIN entity_rows USING (table_name)
GROUP BY table_name

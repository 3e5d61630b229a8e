WITH cells AS (
    SELECT *, if(load_dt <= DATE '2024-09-30', 1, 2) AS load_no
    FROM csv_cells JOIN entities ON table_name = source_name AND NOT core
), sizes AS (
    SELECT load_no, table_name, count(DISTINCT line_id) FILTER (NOT blank) AS row_count FROM cells GROUP BY ALL
)
SELECT load_no, table_name, column_name, row_count, count(value) AS value_count
FROM cells JOIN sizes USING (load_no, table_name)
GROUP BY ALL

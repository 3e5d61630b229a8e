WITH registry AS (
    SELECT table_name, list(column_name) AS declared FROM declared_columns GROUP BY table_name
), checked AS (
    SELECT table_name, declared, [name FOR name IN declared IF (doc ->> name) IS NULL] AS absent
    FROM core_rows JOIN registry USING (table_name)
)
SELECT table_name, column_name, count(*) FILTER (list_contains(absent, column_name)) AS null_values,
    count(absent) AS total_rows, count(*) FILTER (len(absent) > 0) AS any_null_rows,
    count(*) FILTER (len(absent) = len(declared)) AS all_null_rows
FROM declared_columns JOIN entities USING (table_name) LEFT JOIN checked USING (table_name)
WHERE core
GROUP BY table_name, column_name

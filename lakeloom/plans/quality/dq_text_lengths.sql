SELECT table_name, column_name, max_length AS declared_length, max(length(doc ->> column_name))::INTEGER AS longest,
    count(*) FILTER (length(doc ->> column_name) > max_length) AS too_long,
    min(key) FILTER (length(doc ->> column_name) > max_length) AS example_key
FROM declared_columns JOIN entities USING (table_name) LEFT JOIN core_rows USING (table_name)
WHERE core AND max_length IS NOT NULL
GROUP BY table_name, column_name, max_length

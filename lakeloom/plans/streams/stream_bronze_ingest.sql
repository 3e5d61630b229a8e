SELECT source_name, file_name, count(*) AS records, sum(list_count(fields[:len(names)]))::BIGINT AS filled_values
FROM csv_lines
WHERE NOT blank
GROUP BY source_name, file_name

SELECT line_id, source_name, column_name, raw_value, if(value IS NULL, 'type', 'length') AS problem
FROM csv_values
WHERE raw_value IS NOT NULL AND (value IS NULL OR length(raw_value) > max_length)

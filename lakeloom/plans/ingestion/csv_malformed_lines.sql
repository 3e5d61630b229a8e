SELECT line_id, source_name, file_name, line_no, line_text,
    len(names)::INTEGER AS expected_fields, if(blank, 0, len(fields))::INTEGER AS found_fields,
    CASE WHEN blank THEN 'blank' WHEN len(fields) < len(names) THEN 'short' ELSE 'long' END AS problem
FROM csv_lines
WHERE blank OR len(fields) <> len(names)

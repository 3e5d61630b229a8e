WITH named AS (
    SELECT label, id, lower(trim(regexp_replace(header_name, '[^A-Za-z0-9_]+', '_', 'g'), '_')) AS property, value
    FROM call_center_records JOIN csv_cells USING (line_id)
    WHERE is_last
    QUALIFY row_number() OVER (PARTITION BY line_id, property ORDER BY place DESC) = 1
)
SELECT * FROM named WHERE property NOT IN ('', 'id') AND value IS NOT NULL
UNION ALL
SELECT label, id, 'id', id FROM call_center_records WHERE is_last

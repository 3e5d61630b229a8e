WITH properties AS (
    SELECT label, id, column_name, value FROM call_center_records JOIN csv_cells USING (line_id) WHERE is_last
)
SELECT src_id AS agent_id,
    (SELECT value FROM properties WHERE label = 'Agent' AND id = src_id AND column_name = 'agent name') AS agent_name,
    rel_type, dst_id AS call_id,
    (SELECT value FROM properties WHERE label = 'Call' AND id = dst_id AND column_name = 'area code') AS area_code
FROM (SELECT DISTINCT * FROM call_center_links WHERE rel_type = 'HANDLED')
ORDER BY call_id, agent_id
LIMIT 50

WITH edges AS (SELECT DISTINCT * FROM call_center_links),
ends AS (SELECT *, unnest([src_label, dst_label]) AS label, unnest([src_id, dst_id]) AS id FROM edges),
starts AS (
    SELECT label, id FROM ends GROUP BY label, id
    QUALIFY 1 = row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, id)
), near AS (
    SELECT label AS start_label, id AS start_id, label, id, 1 AS hop FROM starts
    UNION
    SELECT label, id, unnest([src_label, dst_label]), unnest([src_id, dst_id]), 2 FROM starts JOIN ends USING (label, id)
), nodes AS (
    SELECT label, id, max(load_dt) AS load_dt FROM call_center_records JOIN landing_lines USING (line_id) GROUP BY ALL
)
SELECT start_label, start_id, min(hop) AS hop, src_label, src_id, rel_type, dst_label, dst_id,
    src.load_dt AS src_load_dt, dst.load_dt AS dst_load_dt
FROM near
JOIN ends USING (label, id)
JOIN nodes src ON src.label = src_label AND src.id = src_id
JOIN nodes dst ON dst.label = dst_label AND dst.id = dst_id
GROUP BY ALL

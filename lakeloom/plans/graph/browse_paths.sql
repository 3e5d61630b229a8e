SELECT parent_label AS src_label, parent_key::VARCHAR AS src_id, rel_type,
    child_label AS dst_label, child_key::VARCHAR AS dst_id,
    parent.last_load_dt AS src_load_dt, child.last_load_dt AS dst_load_dt
FROM core_edges
JOIN core_nodes parent ON parent.label = parent_label AND parent.key = parent_key
JOIN core_nodes child ON child.label = child_label AND child.key = child_key
ORDER BY dst_id, rel_type, src_id
LIMIT 100

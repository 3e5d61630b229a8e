SELECT rel_type, parent_label AS src_label, parent_key::VARCHAR AS src_id,
    child_label AS dst_label, child_key::VARCHAR AS dst_id
FROM all_edges

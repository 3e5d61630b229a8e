SELECT rel_type, parent_key::VARCHAR AS src_id, child_key::VARCHAR AS dst_id
FROM core_edges
WHERE rel_type IN ('GENERATES_CLAIM', 'HAS_PAYMENT')

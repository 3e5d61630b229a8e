SELECT rel_type, parent_key::VARCHAR AS source_id, child_key::VARCHAR AS target_id, load_dt
FROM core_children
WHERE keyed AND NOT parent_exists

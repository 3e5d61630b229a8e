SELECT rel_type, parent_label, key::VARCHAR AS source_id
FROM relationships r JOIN core_nodes ON table_name = parent_table
WHERE core AND NOT EXISTS (SELECT 1 FROM core_children c WHERE c.rel_type = r.rel_type AND keyed AND parent_key = key)

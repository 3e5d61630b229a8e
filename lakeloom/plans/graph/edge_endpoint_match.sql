WITH early AS (SELECT * FROM core_nodes WHERE first_load_dt <= DATE '2024-09-30')
SELECT DISTINCT rel_type, parent_key::VARCHAR AS src_id, child_key::VARCHAR AS dst_id,
    CASE
        WHEN parent.key IS NULL AND child.key IS NULL THEN 'neither'
        WHEN parent.key IS NULL THEN 'no_source' WHEN child.key IS NULL THEN 'no_target' ELSE 'matched'
    END AS status
FROM core_children
LEFT JOIN early parent ON parent.label = parent_label AND parent.key = parent_key
LEFT JOIN early child ON child.label = child_label AND child.key = child_key
WHERE keyed

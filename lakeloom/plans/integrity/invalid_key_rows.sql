SELECT rel_type, parent_key::VARCHAR AS source_id, child_key::VARCHAR AS target_id, load_dt,
    CASE
        WHEN parent_key IS NULL AND child_key IS NULL THEN 'both'
        WHEN parent_key IS NULL THEN 'foreign_key'
        ELSE 'child_key'
    END AS missing
FROM core_children
WHERE NOT keyed

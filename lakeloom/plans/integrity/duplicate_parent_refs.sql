SELECT rel_type, parent_key::VARCHAR AS source_id, count(*) AS child_rows, count(DISTINCT child_key) AS child_keys,
    parent_exists
FROM core_children
WHERE keyed
GROUP BY ALL
HAVING count(*) > 1

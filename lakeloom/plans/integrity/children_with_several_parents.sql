SELECT rel_type, child_key, count(*) AS parent_count, list(parent_key ORDER BY parent_key) AS parent_keys
FROM core_edges
GROUP BY ALL
HAVING count(*) > 1

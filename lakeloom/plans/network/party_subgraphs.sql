WITH RECURSIVE below AS (
    SELECT parent_key AS root, child_label AS label, child_key AS key, 1 AS hops
    FROM core_edges
    WHERE parent_label = 'Party'
    UNION
    SELECT root, child_label, child_key, hops + 1
    FROM below JOIN core_edges ON parent_label = label AND parent_key = key
)
SELECT root::VARCHAR AS party_id, label, key::VARCHAR AS id, min(hops) AS hops FROM below GROUP BY ALL

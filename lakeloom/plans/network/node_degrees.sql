SELECT label, key::VARCHAR AS id,
    (SELECT count(*) FROM core_edges WHERE parent_label = label AND parent_key = key) AS out_degree,
    (SELECT count(*) FROM core_edges WHERE child_label = label AND child_key = key) AS in_degree
FROM core_nodes

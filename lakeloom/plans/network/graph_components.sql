WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM customer_side_links
), smallest(node, component) USING KEY (node) AS (
    SELECT label || ':' || key, label || ':' || key FROM core_nodes WHERE label NOT IN ('Product', 'CallType', 'Agent')
    UNION ALL
    SELECT neighbour, offered
    FROM (SELECT neighbour, min(component) AS offered FROM smallest JOIN links USING (node) GROUP BY neighbour)
    JOIN recurring.smallest known ON known.node = neighbour
    WHERE offered < known.component
)
SELECT split_part(node, ':', 1) AS label, split_part(node, ':', 2) AS id, component,
    count(*) OVER (PARTITION BY component) AS component_size,
    count(*) FILTER (node LIKE 'Party:%') OVER (PARTITION BY component) AS party_count
FROM smallest

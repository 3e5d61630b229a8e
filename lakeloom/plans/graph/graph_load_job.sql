WITH counts AS (
    SELECT 'node' AS kind, label AS name, count(key) AS sent, count(DISTINCT key) AS kept,
        count(load_dt) - count(key) AS left_out
    FROM entities LEFT JOIN entity_rows USING (table_name)
    GROUP BY label
    UNION ALL
    SELECT 'edge', rel_type, count(DISTINCT (parent_key, child_key)) FILTER (keyed AND parent_exists) AS pairs, pairs,
        count(*) FILTER (NOT (keyed AND parent_exists))
    FROM relationships LEFT JOIN all_children USING (rel_type)
    GROUP BY rel_type
)
SELECT kind, name, if(passed, 'loaded', 'blocked') AS status, if(passed, sent, 0) AS submitted,
    if(passed, kept, 0) AS stored, if(passed, left_out, 0) AS skipped
FROM (SELECT *, (SELECT passed FROM gate) AS passed FROM counts)

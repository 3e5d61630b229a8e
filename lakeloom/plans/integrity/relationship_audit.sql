WITH counts AS (
    SELECT rel_type, cardinality,
        (SELECT count(*) FROM all_children c WHERE c.rel_type = r.rel_type AND NOT keyed) AS invalid_keys,
        (SELECT count(*) FROM all_children c WHERE c.rel_type = r.rel_type AND keyed AND NOT parent_exists)
            AS unmatched_children,
        (SELECT count(*) FROM all_nodes n WHERE n.table_name = r.parent_table AND NOT EXISTS (
            SELECT 1 FROM all_children c WHERE c.rel_type = r.rel_type AND keyed AND c.parent_key = n.key
        )) AS missing_children,
        (SELECT count(*) FROM (
            SELECT rel_type FROM all_children WHERE keyed GROUP BY rel_type, parent_key HAVING count(*) > 1
        ) d WHERE d.rel_type = r.rel_type) AS duplicate_parent_refs
    FROM relationships r
)
SELECT *, invalid_keys + unmatched_children AS skipped,
    cardinality = '1:M' OR invalid_keys + unmatched_children + missing_children + duplicate_parent_refs = 0 AS passed
FROM counts

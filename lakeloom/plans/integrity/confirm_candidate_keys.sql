WITH counts AS (
    SELECT child_table || '.' || child_column AS child_column, e.table_name AS parent_table,
        (SELECT count(DISTINCT parent_key) FROM core_children c WHERE c.rel_type = r.rel_type) AS child_values,
        (SELECT count(*) FROM core_nodes n WHERE n.table_name = e.table_name) AS parent_keys,
        (SELECT count(DISTINCT key) FROM core_children c JOIN core_nodes n ON key = parent_key
            WHERE c.rel_type = r.rel_type AND n.table_name = e.table_name) AS shared_values
    FROM relationships r JOIN entities e ON e.core = r.core
    WHERE child_table IN ('claim_payment', 'route_call_details', 'terminate_calls', 'agent_event_details')
)
SELECT *, shared_values / nullif(child_values, 0) AS containment,
    shared_values / nullif(child_values + parent_keys - shared_values, 0) AS overlap
FROM counts

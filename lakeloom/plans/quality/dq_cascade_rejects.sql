WITH RECURSIVE documents(child_table, key_value, doc) AS (
    SELECT 'policies', policy_sk, to_json(t) FROM latest_policies t
    UNION ALL SELECT 'fact_claim', claim_sk, to_json(t) FROM latest_fact_claim t
    UNION ALL SELECT 'claim_payment', payment_sk, to_json(t) FROM latest_claim_payment t
    UNION ALL SELECT 'route_call_details', route_call_sk, to_json(t) FROM latest_route_call_details t
    UNION ALL SELECT 'terminate_calls', termination_call_sk, to_json(t) FROM latest_terminate_calls t
    UNION ALL SELECT 'agent_event_details', agent_event_sk, to_json(t) FROM latest_agent_event_details t
), links AS (
    SELECT child_table, key_value, rel_type, parent_table, (doc ->> child_column)::BIGINT AS parent_key
    FROM documents JOIN relationships USING (child_table)
    WHERE parent_key IS NOT NULL
), causes AS (
    SELECT child_table AS table_name, key_value, 1 AS round_no, rel_type, parent_key
    FROM links ANTI JOIN core_nodes n ON n.table_name = parent_table AND key = parent_key
    UNION ALL
    SELECT child_table, links.key_value, round_no + 1, links.rel_type, links.parent_key
    FROM links JOIN causes ON table_name = parent_table AND causes.key_value = links.parent_key
)
SELECT * FROM causes QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY round_no, rel_type) = 1

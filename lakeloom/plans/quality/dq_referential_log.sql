WITH guards AS (
    SELECT unnest(tables) AS guarded, printf('ENG_DQ_REF%02d', generate_subscripts(tables, 1)) AS rule_id
    FROM (SELECT [
        'party', 'policies', 'policies', 'product', 'coverage', 'call_types', 'service_request', 'fact_service_request',
        'fact_claim', 'claim_payment', 'agents', 'agent_event_details', 'route_call_details', 'terminate_calls'
    ] AS tables)
), declared AS (
    SELECT child_table, child_column, parent_table FROM relationships
    UNION ALL
    VALUES
        ('fact_claim', 'party_sk', 'party'),
        ('fact_service_request', 'party_sk', 'party'),
        ('service_request', 'policy_sk', 'policies'),
        ('fact_service_request', 'policy_sk', 'policies')
), findings AS (
    SELECT table_name AS guarded, table_name, key_column AS column_name, key AS key_value,
        if(key IS NULL, 'null_key', 'duplicate') AS problem, count(*) AS row_count, min(load_dt) AS first_load_dt
    FROM entity_rows JOIN entities USING (table_name)
    GROUP BY table_name, key_column, key
    HAVING key IS NULL OR count(*) > 1
    UNION ALL
    SELECT parent_table, child_table, child_column, value, 'unresolved', count(*), min(load_dt)
    FROM (
        SELECT declared.*, (doc ->> child_column)::BIGINT AS value, load_dt
        FROM declared JOIN entity_rows ON table_name = child_table
    )
    ANTI JOIN all_nodes ON table_name = parent_table AND key = value
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT rule_id, findings.* EXCLUDE (guarded), 'Referential' AS rule_level, 'High' AS severity,
    if(problem = 'null_key', 'reject', 'flag') AS disposition
FROM findings JOIN guards USING (guarded)

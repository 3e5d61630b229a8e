WITH guarded AS (
    SELECT [
        'party', 'policies', 'policies', 'product', 'coverage', 'call_types', 'service_request', 'fact_service_request',
        'fact_claim', 'claim_payment', 'agents', 'agent_event_details', 'route_call_details', 'terminate_calls'
    ] AS names
), counts AS (
    SELECT printf('ENG_DQ_REF%02d', number) AS rule_id, table_name, key_column, count(load_dt) AS row_count,
        count(load_dt) - count(key) AS null_keys, count(DISTINCT key) FILTER (copies > 1) AS duplicate_keys,
        count(key) - count(DISTINCT key) AS surplus_rows
    FROM (SELECT unnest(names) AS table_name, generate_subscripts(names, 1) AS number FROM guarded)
    JOIN entities USING (table_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS copies FROM entity_rows) USING (table_name)
    GROUP BY number, table_name, key_column
)
SELECT *, null_keys = 0 AND duplicate_keys = 0 AS passed FROM counts

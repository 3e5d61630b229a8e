WITH documents(label, key, load_dt, doc) AS (
    SELECT 'Party', party_sk, load_dt, to_json(t) FROM latest_party t
    UNION ALL SELECT 'Policy', policy_sk, load_dt, to_json(t) FROM latest_policies t
    UNION ALL SELECT 'Product', product_sk, load_dt, to_json(t) FROM latest_product t
    UNION ALL SELECT 'FactClaim', claim_sk, load_dt, to_json(t) FROM latest_fact_claim t
    UNION ALL SELECT 'ClaimPayment', payment_sk, load_dt, to_json(t) FROM latest_claim_payment t
    UNION ALL SELECT 'CallType', call_type_sk, load_dt, to_json(t) FROM latest_call_types t
    UNION ALL SELECT 'RouteCallDetail', route_call_sk, load_dt, to_json(t) FROM latest_route_call_details t
    UNION ALL SELECT 'TerminationCallDetail', termination_call_sk, load_dt, to_json(t) FROM latest_terminate_calls t
    UNION ALL SELECT 'Agent', agent_sk, load_dt, to_json(t) FROM latest_agents t
    UNION ALL SELECT 'AgentEventDetail', agent_event_sk, load_dt, to_json(t) FROM latest_agent_event_details t
)
SELECT label, key::VARCHAR AS id, load_dt,
    list_sort(['id'] || [name FOR name IN json_keys(doc) IF (doc ->> name) IS NOT NULL]) AS property_names
FROM documents
ORDER BY id, label
LIMIT 100

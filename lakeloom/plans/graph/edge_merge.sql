WITH runs(run_no, last_day) AS (
    VALUES (1, DATE '2024-09-30'), (2, DATE 'infinity')
), seen(run_no, last_day, child_table, child_key, doc) AS (
    SELECT runs.*, 'policies', policy_sk, to_json(t)
    FROM policies t JOIN runs ON load_dt <= last_day
    QUALIFY 1 = row_number() OVER (PARTITION BY run_no, policy_sk ORDER BY
        load_dt DESC, enterprise_policy_id DESC, policy_bk DESC, party_sk DESC, product_sk DESC, property_sk DESC,
        policy_number DESC, policy_type_cd DESC, policy_status_cd DESC, policy_start_dt DESC, policy_end_dt DESC,
        annual_premium_amt DESC, effective_dtm DESC, expiry_dtm DESC, current_ind DESC)
    UNION ALL
    SELECT runs.*, 'fact_claim', claim_sk, to_json(t)
    FROM fact_claim t JOIN runs ON load_dt <= last_day
    QUALIFY 1 = row_number() OVER (PARTITION BY run_no, claim_sk ORDER BY
        load_dt DESC, enterprise_claim_id DESC, policy_sk DESC, party_sk DESC, claim_number DESC, claim_type_cd DESC,
        claim_status_cd DESC, loss_dt DESC, reported_dt DESC, closed_dt DESC, claimed_amt DESC, approved_amt DESC,
        settlement_amt DESC, fraud_ind DESC)
    UNION ALL
    SELECT runs.*, 'claim_payment', payment_sk, to_json(t)
    FROM claim_payment t JOIN runs ON load_dt <= last_day
    QUALIFY 1 = row_number() OVER (PARTITION BY run_no, payment_sk ORDER BY
        load_dt DESC, claim_sk DESC, payment_number DESC, payment_amt DESC, payment_dt DESC, payment_status_cd DESC,
        payment_type_cd DESC)
    UNION ALL
    SELECT runs.*, 'route_call_details', route_call_sk, to_json(t)
    FROM route_call_details t JOIN runs ON load_dt <= last_day
    QUALIFY 1 = row_number() OVER (PARTITION BY run_no, route_call_sk ORDER BY
        load_dt DESC, contact_id DESC, customer_sk DESC, call_type_sk DESC, routing_queue_cd DESC,
        routing_profile_cd DESC, channel_cd DESC, call_start_dtm DESC, call_end_dtm DESC, total_duration_sec DESC,
        transfer_ind DESC)
    UNION ALL
    SELECT runs.*, 'terminate_calls', termination_call_sk, to_json(t)
    FROM terminate_calls t JOIN runs ON load_dt <= last_day
    QUALIFY 1 = row_number() OVER (PARTITION BY run_no, termination_call_sk ORDER BY
        load_dt DESC, route_call_sk DESC, contact_id DESC, termination_reason_cd DESC, disconnect_party_cd DESC,
        call_outcome_cd DESC, termination_dtm DESC)
    UNION ALL
    SELECT runs.*, 'agent_event_details', agent_event_sk, to_json(t)
    FROM agent_event_details t JOIN runs ON load_dt <= last_day
    QUALIFY 1 = row_number() OVER (PARTITION BY run_no, agent_event_sk ORDER BY
        load_dt DESC, contact_id DESC, agent_sk DESC, route_call_sk DESC, event_type_cd DESC, event_start_dtm DESC,
        event_end_dtm DESC, event_duration_sec DESC)
)
SELECT rel_type, key::VARCHAR AS src_id, child_key::VARCHAR AS dst_id,
    CASE WHEN max(run_no) = 1 THEN 'stale' WHEN min(run_no) = 2 THEN 'added' ELSE 'confirmed' END AS state
FROM (SELECT *, (doc ->> child_column)::BIGINT AS key FROM seen JOIN relationships USING (child_table))
JOIN core_nodes USING (key)
WHERE child_key IS NOT NULL AND table_name = parent_table AND first_load_dt <= last_day
GROUP BY rel_type, key, child_key

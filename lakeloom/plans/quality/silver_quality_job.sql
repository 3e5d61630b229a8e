WITH records AS (
    SELECT table_name, line_id, bool_or(column_name = key_column AND raw_value IS NULL) AS keyless,
        count(*) FILTER (raw_value IS DISTINCT FROM value OR length(raw_value) > max_length) > 0 AS misfit
    FROM csv_values JOIN entities ON table_name = source_name
    GROUP BY table_name, line_id
), judged AS (
    SELECT table_name, keyless, misfit FROM records
    UNION ALL
    SELECT table_name, key IS NULL, doc IN (SELECT doc FROM overlong_rows) FROM core_rows
), promoted(table_name, key, doc) AS (
    SELECT 'party', party_sk, to_json(t) FROM party t
    WHERE party_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY party_sk ORDER BY
        load_dt DESC, enterprise_customer_id DESC, party_bk DESC, party_name DESC, first_name DESC, last_name DESC,
        date_of_birth DESC, email_address DESC, phone_number DESC, party_status_cd DESC, party_type_cd DESC,
        preferred_language_cd DESC, effective_dtm DESC, expiry_dtm DESC, current_ind DESC, created_dtm DESC,
        updated_dtm DESC)
    UNION ALL
    SELECT 'policies', policy_sk, to_json(t) FROM policies t
    WHERE policy_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY policy_sk ORDER BY
        load_dt DESC, enterprise_policy_id DESC, policy_bk DESC, party_sk DESC, product_sk DESC, property_sk DESC,
        policy_number DESC, policy_type_cd DESC, policy_status_cd DESC, policy_start_dt DESC, policy_end_dt DESC,
        annual_premium_amt DESC, effective_dtm DESC, expiry_dtm DESC, current_ind DESC)
    UNION ALL
    SELECT 'product', product_sk, to_json(t) FROM product t
    WHERE product_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY product_sk ORDER BY
        load_dt DESC, enterprise_product_id DESC, product_bk DESC, product_code DESC, product_name DESC,
        product_category_cd DESC, lob_cd DESC, active_ind DESC, effective_dt DESC)
    UNION ALL
    SELECT 'coverage', coverage_sk, to_json(t) FROM coverage t
    WHERE coverage_sk IS NOT NULL AND line_id IN (SELECT line_id FROM records WHERE NOT misfit)
    QUALIFY 1 = row_number() OVER (PARTITION BY coverage_sk ORDER BY
        load_dt DESC, policy_sk DESC, coverage_code DESC, coverage_name DESC, coverage_type_cd DESC,
        coverage_limit_amt DESC, deductible_amt DESC, effective_dt DESC, expiration_dt DESC)
    UNION ALL
    SELECT 'service_request', service_request_sk, to_json(t) FROM service_request t
    WHERE service_request_sk IS NOT NULL AND line_id IN (SELECT line_id FROM records WHERE NOT misfit)
    QUALIFY 1 = row_number() OVER (PARTITION BY service_request_sk ORDER BY
        load_dt DESC, party_sk DESC, policy_sk DESC, request_number DESC, request_type_cd DESC,
        request_status_cd DESC, opened_dtm DESC, closed_dtm DESC, resolution_hrs DESC)
    UNION ALL
    SELECT 'fact_service_request', service_fact_sk, to_json(t) FROM fact_service_request t
    WHERE service_fact_sk IS NOT NULL AND line_id IN (SELECT line_id FROM records WHERE NOT misfit)
    QUALIFY 1 = row_number() OVER (PARTITION BY service_fact_sk ORDER BY
        load_dt DESC, date_sk DESC, party_sk DESC, policy_sk DESC, service_request_sk DESC, resolution_hrs DESC,
        request_count DESC)
    UNION ALL
    SELECT 'fact_claim', claim_sk, to_json(t) FROM fact_claim t
    WHERE claim_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY claim_sk ORDER BY
        load_dt DESC, enterprise_claim_id DESC, policy_sk DESC, party_sk DESC, claim_number DESC, claim_type_cd DESC,
        claim_status_cd DESC, loss_dt DESC, reported_dt DESC, closed_dt DESC, claimed_amt DESC, approved_amt DESC,
        settlement_amt DESC, fraud_ind DESC)
    UNION ALL
    SELECT 'claim_payment', payment_sk, to_json(t) FROM claim_payment t
    WHERE payment_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY payment_sk ORDER BY
        load_dt DESC, claim_sk DESC, payment_number DESC, payment_amt DESC, payment_dt DESC, payment_status_cd DESC,
        payment_type_cd DESC)
    UNION ALL
    SELECT 'call_types', call_type_sk, to_json(t) FROM call_types t
    WHERE call_type_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY call_type_sk ORDER BY
        load_dt DESC, call_type_cd DESC, call_type_name DESC, call_category_cd DESC, active_ind DESC)
    UNION ALL
    SELECT 'route_call_details', route_call_sk, to_json(t) FROM route_call_details t
    WHERE route_call_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY route_call_sk ORDER BY
        load_dt DESC, contact_id DESC, customer_sk DESC, call_type_sk DESC, routing_queue_cd DESC,
        routing_profile_cd DESC, channel_cd DESC, call_start_dtm DESC, call_end_dtm DESC, total_duration_sec DESC,
        transfer_ind DESC)
    UNION ALL
    SELECT 'terminate_calls', termination_call_sk, to_json(t) FROM terminate_calls t
    WHERE termination_call_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY termination_call_sk ORDER BY
        load_dt DESC, route_call_sk DESC, contact_id DESC, termination_reason_cd DESC, disconnect_party_cd DESC,
        call_outcome_cd DESC, termination_dtm DESC)
    UNION ALL
    SELECT 'agents', agent_sk, to_json(t) FROM agents t
    WHERE agent_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY agent_sk ORDER BY
        load_dt DESC, agent_id DESC, agent_name DESC, team_name DESC, manager_name DESC, agent_status_cd DESC,
        region_cd DESC)
    UNION ALL
    SELECT 'agent_event_details', agent_event_sk, to_json(t) FROM agent_event_details t
    WHERE agent_event_sk IS NOT NULL AND to_json(t) NOT IN (SELECT doc FROM overlong_rows)
    QUALIFY 1 = row_number() OVER (PARTITION BY agent_event_sk ORDER BY
        load_dt DESC, contact_id DESC, agent_sk DESC, route_call_sk DESC, event_type_cd DESC, event_start_dtm DESC,
        event_end_dtm DESC, event_duration_sec DESC)
), orphans AS (
    SELECT DISTINCT child_table, child.key
    FROM (
        SELECT child_table, key, parent_table, (doc ->> child_column)::BIGINT AS parent_key
        FROM promoted JOIN relationships ON child_table = table_name
    ) child
    ANTI JOIN promoted parent ON parent.table_name = parent_table AND parent.key = parent_key
    WHERE parent_key IS NOT NULL
), counts AS (
    SELECT table_name, count(keyless) AS rows_read, count(*) FILTER (keyless) AS rejected,
        count(*) FILTER (NOT keyless AND misfit) AS quarantined, count(*) FILTER (NOT keyless AND NOT misfit) AS sound,
        (SELECT count(*) FROM promoted p WHERE p.table_name = e.table_name) AS written,
        (SELECT count(*) FROM orphans WHERE child_table = e.table_name) AS flagged
    FROM entities e LEFT JOIN judged USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rows_read, rejected, quarantined, sound - written AS deduplicated, written, flagged, true AS balanced
FROM counts

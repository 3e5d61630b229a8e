SELECT table_name, (load_dt - event_day)::INTEGER AS lag_days, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY table_name ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY table_name) AS share_landed
FROM (
    SELECT 'fact_claim' AS table_name, load_dt, reported_dt AS event_day FROM fact_claim
    UNION ALL SELECT 'party', load_dt, effective_dtm::DATE FROM party
    UNION ALL SELECT 'policies', load_dt, effective_dtm::DATE FROM policies
    UNION ALL SELECT 'product', load_dt, effective_dt FROM product
    UNION ALL SELECT 'coverage', load_dt, effective_dt FROM coverage
    UNION ALL SELECT 'service_request', load_dt, opened_dtm::DATE FROM service_request
    UNION ALL SELECT 'fact_service_request', load_dt, try_strptime(date_sk::VARCHAR, '%Y%m%d')::DATE
        FROM fact_service_request WHERE date_sk BETWEEN 10000000 AND 99999999
    UNION ALL SELECT 'claim_payment', load_dt, payment_dt FROM claim_payment
    UNION ALL SELECT 'route_call_details', load_dt, call_start_dtm::DATE FROM route_call_details
    UNION ALL SELECT 'terminate_calls', load_dt, termination_dtm::DATE FROM terminate_calls
    UNION ALL SELECT 'agent_event_details', load_dt, event_start_dtm::DATE FROM agent_event_details
)
WHERE event_day IS NOT NULL
GROUP BY table_name, lag_days

WITH worked AS (
    SELECT route_call_sk, count(*) AS n, sum(event_duration_sec) FILTER (event_duration_sec >= 0) AS duration,
        list(agent_sk ORDER BY event_start_dtm NULLS LAST, agent_event_sk) FILTER (agent_sk IS NOT NULL) AS turns
    FROM latest_agent_event_details
    GROUP BY route_call_sk
), ended AS (
    SELECT route_call_sk, call_outcome_cd
    FROM terminate_calls
    QUALIFY 1 = row_number() OVER (PARTITION BY route_call_sk ORDER BY
        load_dt DESC, termination_call_sk DESC, contact_id DESC, termination_reason_cd DESC, disconnect_party_cd DESC,
        call_outcome_cd DESC)
)
SELECT route_call_sk, customer_sk, call_type_name, coalesce(n, 0) AS event_count,
    coalesce(duration, 0)::BIGINT AS event_seconds,
    coalesce([agent FOR agent, place IN turns IF place = 1 OR agent <> turns[place - 1]], []) AS agent_path,
    call_outcome_cd
FROM latest_route_call_details
LEFT JOIN latest_call_types USING (call_type_sk)
LEFT JOIN worked USING (route_call_sk)
LEFT JOIN ended USING (route_call_sk)

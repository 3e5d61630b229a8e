SELECT claim_sk, party_sk, count(route_call_sk) AS call_count,
    coalesce(sum(total_duration_sec) FILTER (total_duration_sec >= 0), 0)::BIGINT AS call_seconds,
    min(call_start_dtm) AS first_call_dtm
FROM latest_fact_claim
LEFT JOIN latest_route_call_details
    ON customer_sk = party_sk AND call_start_dtm >= reported_dt AND call_start_dtm < reported_dt + 14
GROUP BY claim_sk, party_sk

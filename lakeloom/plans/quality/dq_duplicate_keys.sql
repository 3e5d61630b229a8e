WITH ranked AS (
    SELECT *, json_merge_patch(to_json(calls), '{"load_dt": null}') AS declared,
        row_number() OVER (PARTITION BY contact_id ORDER BY
            load_dt DESC, route_call_sk DESC, customer_sk DESC, call_type_sk DESC, routing_queue_cd DESC,
            routing_profile_cd DESC, channel_cd DESC, call_start_dtm DESC, call_end_dtm DESC, total_duration_sec DESC,
            transfer_ind DESC) AS place
    FROM route_call_details calls
)
SELECT contact_id, count(*) + 1 AS row_count,
    kept.route_call_sk AS kept_call_sk, kept.customer_sk AS kept_customer_sk, kept.load_dt AS kept_load_dt,
    count(*) FILTER (other.declared = kept.declared) AS deduplicated,
    count(*) FILTER (other.declared <> kept.declared) AS quarantined
FROM ranked kept JOIN ranked other USING (contact_id)
WHERE kept.place = 1 AND other.place > 1
GROUP BY ALL

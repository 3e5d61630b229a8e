WITH mapped AS (
    SELECT route_call_sk AS interaction_id, nullif(upper(trim(contact_id, ' ')), '') AS contact_id,
        customer_sk AS party_id, nullif(upper(trim(channel_cd, ' ')), '') AS channel,
        call_start_dtm AS started_at, call_end_dtm AS ended_at, total_duration_sec AS duration_sec,
        CASE upper(trim(transfer_ind, ' ')) WHEN 'Y' THEN true WHEN 'N' THEN false END AS transferred
    FROM route_call_details
)
SELECT *,
    [violation FOR violation IN [
        CASE WHEN interaction_id IS NULL OR contact_id IS NULL THEN 'id' END,
        CASE WHEN coalesce(channel, '') NOT IN ('VOICE', 'CHAT', 'EMAIL', 'SMS') THEN 'channel' END,
        CASE WHEN started_at IS NULL THEN 'start' END,
        CASE WHEN ended_at < started_at THEN 'end' END,
        CASE WHEN duration_sec < 0 THEN 'duration' END
    ] IF violation IS NOT NULL] AS violations,
    len(violations) = 0 AS conforms
FROM mapped

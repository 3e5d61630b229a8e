WITH days AS (
    SELECT load_dt AS day FROM route_call_details UNION SELECT load_dt FROM terminate_calls
), calls AS (
    SELECT DISTINCT day, route_call_sk, true AS landed
    FROM days JOIN route_call_details ON load_dt <= day
    WHERE route_call_sk IS NOT NULL
), endings AS (
    SELECT day, route_call_sk, count(*) AS n
    FROM days JOIN terminate_calls ON load_dt <= day
    WHERE route_call_sk IS NOT NULL AND termination_call_sk IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT day AS load_dt,
        (SELECT count(*) FROM terminate_calls t
            WHERE t.load_dt <= day AND (t.route_call_sk IS NULL OR termination_call_sk IS NULL)) AS invalid_keys,
        coalesce(sum(n) FILTER (landed IS NULL), 0)::BIGINT AS unmatched_children,
        count(*) FILTER (landed AND n IS NULL) AS missing_children,
        count(*) FILTER (n > 1) AS duplicate_parent_refs
    FROM days LEFT JOIN (SELECT * FROM calls FULL JOIN endings USING (day, route_call_sk)) USING (day)
    GROUP BY day
)
SELECT *, invalid_keys + unmatched_children + missing_children + duplicate_parent_refs = 0 AS passed FROM counts

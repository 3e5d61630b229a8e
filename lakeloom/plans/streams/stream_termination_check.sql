WITH calls AS (
    SELECT DISTINCT route_call_sk, call_start_dtm
    FROM route_call_details
    WHERE route_call_sk IS NOT NULL AND call_start_dtm IS NOT NULL
), endings AS (
    SELECT DISTINCT termination_call_sk, route_call_sk, termination_dtm
    FROM terminate_calls
    WHERE termination_call_sk IS NOT NULL AND route_call_sk IS NOT NULL AND termination_dtm IS NOT NULL
)
SELECT coalesce(calls.route_call_sk, endings.route_call_sk) AS route_call_sk,
    call_start_dtm, termination_call_sk, termination_dtm,
    CASE
        WHEN call_start_dtm IS NULL THEN 'no_call' WHEN termination_dtm IS NULL THEN 'no_termination' ELSE 'paired'
    END AS status
FROM calls FULL JOIN endings
    ON calls.route_call_sk = endings.route_call_sk
    AND termination_dtm BETWEEN call_start_dtm AND call_start_dtm + INTERVAL 4 HOUR

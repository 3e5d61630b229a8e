WITH marked AS (
    SELECT *, call_start_dtm >= lag(call_start_dtm) OVER in_time + INTERVAL 24 HOUR AS opens
    FROM (SELECT DISTINCT customer_sk, route_call_sk, call_start_dtm FROM route_call_details)
    WHERE customer_sk IS NOT NULL AND route_call_sk IS NOT NULL AND call_start_dtm IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_sk ORDER BY call_start_dtm)
)
SELECT customer_sk, min(call_start_dtm) AS first_start, max(call_start_dtm) AS last_start, count(*) AS contacts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_sk ORDER BY call_start_dtm) AS episode FROM marked)
GROUP BY customer_sk, episode

SELECT date_trunc('hour', call_start_dtm) AS hour_start,
    coalesce(nullif(upper(trim(channel_cd, ' ')), ''), 'UNKNOWN') AS channel,
    count(*) AS row_count, count(*) - count(route_call_sk) AS null_keys,
    count(*) - count(customer_sk) AS null_customers, count(customer_sk) - count(party_sk) AS unknown_customers
FROM route_call_details LEFT JOIN (SELECT DISTINCT party_sk FROM party) ON party_sk = customer_sk
WHERE call_start_dtm IS NOT NULL
GROUP BY hour_start, channel

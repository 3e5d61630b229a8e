WITH facts AS (
    SELECT fact.request_count, fact.resolution_hrs, request.service_request_sk AS request,
        coalesce(nullif(upper(trim(request_type_cd, ' ')), ''), 'UNKNOWN') AS request_type,
        CASE WHEN date_sk BETWEEN 10000000 AND 99999999 THEN try_strptime(date_sk::VARCHAR, '%Y%m%d') END AS day
    FROM latest_fact_service_request fact LEFT JOIN latest_service_request request USING (service_request_sk)
), levels(period_level, depth) AS (VALUES ('total', 0), ('year', 1), ('quarter', 2), ('month', 3))
SELECT period_level,
    CASE WHEN depth >= 1 THEN year(day)::INTEGER END AS year_nbr,
    CASE WHEN depth >= 2 THEN quarter(day)::INTEGER END AS quarter_nbr,
    CASE WHEN depth >= 3 THEN monthname(day) END AS month_nm,
    request_type, count(*) AS fact_count, count(DISTINCT request) AS distinct_requests,
    coalesce(sum(request_count), 0)::BIGINT AS request_count,
    sum(resolution_hrs)::DOUBLE / nullif(count(resolution_hrs), 0) AS avg_resolution_hrs
FROM facts JOIN levels ON depth = 0 OR day IS NOT NULL
GROUP BY ALL

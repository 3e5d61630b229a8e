SELECT run_no, 'bronze' AS job_name, table_name, if(count(line_id) > 0, 'success', 'failed') AS status,
    count(*) FILTER (trim(line_text, ' ') <> '') AS records
FROM (
    SELECT run_no, unnest(['coverage', 'property', 'service_request', 'fact_service_request']) AS table_name
    FROM (VALUES (1), (2)) AS run(run_no)
)
LEFT JOIN landing_lines ON source_name = table_name AND (run_no = 2 OR load_dt <= DATE '2024-09-30')
GROUP BY run_no, table_name

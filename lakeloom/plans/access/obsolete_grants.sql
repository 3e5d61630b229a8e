WITH sources AS (SELECT table_name AS name FROM entities UNION ALL SELECT source_name FROM call_center_sources)
SELECT DISTINCT table_name, principal, action_type
FROM table_grants
WHERE lower(table_name) NOT IN (SELECT unnest(['bronze.' || name, 'silver.' || name]) FROM sources)
    AND NOT regexp_full_match(
        lower(table_name), 'framework[.].*|silver[.](canonical_(interaction|party|intent)|date|service_request_summary)'
    )

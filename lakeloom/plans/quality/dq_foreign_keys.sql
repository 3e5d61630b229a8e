WITH declared AS (
    SELECT child_table, child_column, parent_table FROM relationships
    UNION ALL
    VALUES
        ('fact_claim', 'party_sk', 'party'),
        ('fact_service_request', 'party_sk', 'party'),
        ('service_request', 'policy_sk', 'policies'),
        ('fact_service_request', 'policy_sk', 'policies'),
        ('policies', 'property_sk', 'property'),
        ('fact_service_request', 'date_sk', 'date')
), children AS (
    SELECT declared.*, parent_table NOT IN ('property', 'date') AS delivered, load_dt,
        (doc ->> child_column)::BIGINT AS value
    FROM declared LEFT JOIN entity_rows ON table_name = child_table
)
SELECT child_table, child_column, parent_table, count(load_dt) - count(value) AS null_rows,
    CASE WHEN delivered THEN count(value) END AS checked_rows,
    CASE WHEN delivered THEN count(value) FILTER (key IS NULL) END AS orphan_rows,
    CASE WHEN delivered THEN count(DISTINCT value) FILTER (key IS NULL) END AS orphan_values,
    CASE WHEN NOT delivered THEN 'skipped' WHEN orphan_rows > 0 THEN 'failed' ELSE 'passed' END AS status
FROM children LEFT JOIN all_nodes ON table_name = parent_table AND key = value
GROUP BY child_table, child_column, parent_table, delivered

WITH vocabulary(stem, category, intent) AS (
    VALUES
        ('BILLING', 10, 'BILLING'), ('CLAIMS', 20, 'CLAIM'), ('SERVICE', 30, 'POLICY_SERVICE'), ('QUOTES', 40, 'QUOTE'),
        ('RETENTION', 50, 'CANCELLATION'), ('TECH', 60, 'TECHNICAL_SUPPORT'), ('COMPLAINTS', 70, 'COMPLAINT'),
        ('PARTNERS', 80, 'PARTNER_SERVICE'), ('ADDRESS_CHANGE', NULL, 'POLICY_SERVICE'),
        ('DOCUMENTS', NULL, 'POLICY_SERVICE'), ('CANCELLATION', NULL, 'CANCELLATION'), ('COMPLAINT', NULL, 'COMPLAINT')
), mapped AS (
    SELECT 'CALL' AS origin, route_call_sk AS record_id, customer_sk AS party_id, call_start_dtm AS raised_at,
        coalesce(nullif(upper(trim(call_type_cd, ' ')), ''), by_category.stem) AS reason,
        coalesce(by_code.intent, by_category.intent) AS intent
    FROM route_call_details
    LEFT JOIN latest_call_types USING (call_type_sk)
    LEFT JOIN vocabulary by_code ON by_code.stem = regexp_replace(upper(trim(call_type_cd, ' ')), '_[0-9]+$', '')
    LEFT JOIN vocabulary by_category ON by_category.category = call_category_cd
    UNION ALL
    SELECT 'SERVICE_REQUEST', service_request_sk, party_sk, opened_dtm,
        nullif(upper(trim(request_type_cd, ' ')), ''), intent
    FROM service_request LEFT JOIN vocabulary ON stem = upper(trim(request_type_cd, ' '))
)
SELECT *,
    [violation FOR violation IN [
        CASE WHEN record_id IS NULL THEN 'id' END,
        CASE WHEN raised_at IS NULL THEN 'time' END,
        CASE WHEN reason IS NULL THEN 'reason' WHEN intent IS NULL THEN 'intent' END
    ] IF violation IS NOT NULL] AS violations,
    len(violations) = 0 AS conforms
FROM mapped

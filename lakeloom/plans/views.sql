-- Definitions shared by the statements of expected results. A view uses only the views above it.

-- `core` marks the entities that are tables of their own.
CREATE VIEW entities AS
SELECT * FROM (VALUES
    ('party', 'Party', 'party_sk', true),
    ('policies', 'Policy', 'policy_sk', true),
    ('product', 'Product', 'product_sk', true),
    ('coverage', 'Coverage', 'coverage_sk', false),
    ('service_request', 'ServiceRequest', 'service_request_sk', false),
    ('fact_service_request', 'FactServiceRequest', 'service_fact_sk', false),
    ('fact_claim', 'FactClaim', 'claim_sk', true),
    ('claim_payment', 'ClaimPayment', 'payment_sk', true),
    ('call_types', 'CallType', 'call_type_sk', true),
    ('route_call_details', 'RouteCallDetail', 'route_call_sk', true),
    ('terminate_calls', 'TerminationCallDetail', 'termination_call_sk', true),
    ('agents', 'Agent', 'agent_sk', true),
    ('agent_event_details', 'AgentEventDetail', 'agent_event_sk', true)
) AS entity(table_name, label, key_column, core);

CREATE VIEW relationships AS
SELECT link.*, parent.label AS parent_label, child.label AS child_label, parent.core AND child.core AS core
FROM (VALUES
    ('OWNS', 'party', 'policies', 'party_sk', '1:M'),
    ('PRODUCT_FOR', 'product', 'policies', 'product_sk', '1:M'),
    ('HAS_COVERAGE', 'policies', 'coverage', 'policy_sk', '1:M'),
    ('RAISES', 'party', 'service_request', 'party_sk', '1:M'),
    ('GENERATES_EVENT', 'service_request', 'fact_service_request', 'service_request_sk', '1:M'),
    ('GENERATES_CLAIM', 'policies', 'fact_claim', 'policy_sk', '1:M'),
    ('HAS_PAYMENT', 'fact_claim', 'claim_payment', 'claim_sk', '1:M'),
    ('MAKES_CONTACT', 'party', 'route_call_details', 'customer_sk', '1:M'),
    ('CLASSIFIES', 'call_types', 'route_call_details', 'call_type_sk', '1:M'),
    ('HAS_AGENT_EVENT', 'route_call_details', 'agent_event_details', 'route_call_sk', '1:M'),
    ('PERFORMS', 'agents', 'agent_event_details', 'agent_sk', '1:M'),
    ('HAS_TERMINATION', 'route_call_details', 'terminate_calls', 'route_call_sk', '1:1')
) AS link(rel_type, parent_table, child_table, child_column, cardinality)
JOIN entities parent ON parent.table_name = parent_table
JOIN entities child ON child.table_name = child_table;

-- A column's type follows from the ending of its name, unless it is given.
CREATE VIEW declared_columns AS
SELECT table_name, regexp_extract(spec, '^\w+') AS column_name,
    TRY_CAST(regexp_extract(spec, '[0-9]+') AS INTEGER) AS max_length,
    CASE regexp_extract(spec, '[a-z]+$')
        WHEN 'sk' THEN 'bigint' WHEN 'int' THEN 'int' WHEN 'amt' THEN 'decimal'
        WHEN 'dt' THEN 'date' WHEN 'date' THEN 'date' WHEN 'dtm' THEN 'timestamp' ELSE 'string'
    END AS data_type
FROM (SELECT table_name, unnest(specs) AS spec FROM (VALUES
    ('party', [
        'party_sk', 'enterprise_customer_id(100)', 'party_bk(100)', 'party_name(255)', 'first_name(100)',
        'last_name(100)', 'date_of_birth date', 'email_address(255)', 'phone_number(50)', 'party_status_cd(20)',
        'party_type_cd(20)', 'preferred_language_cd(10)', 'effective_dtm', 'expiry_dtm', 'current_ind(1)',
        'created_dtm', 'updated_dtm'
    ]),
    ('policies', [
        'policy_sk', 'enterprise_policy_id(100)', 'policy_bk(100)', 'party_sk', 'product_sk', 'property_sk',
        'policy_number(100)', 'policy_type_cd(50)', 'policy_status_cd(20)', 'policy_start_dt', 'policy_end_dt',
        'annual_premium_amt', 'effective_dtm', 'expiry_dtm', 'current_ind(1)'
    ]),
    ('product', [
        'product_sk', 'enterprise_product_id(100)', 'product_bk(100)', 'product_code(50)', 'product_name(255)',
        'product_category_cd(50)', 'lob_cd(50)', 'active_ind(1)', 'effective_dt'
    ]),
    ('coverage', [
        'coverage_sk', 'policy_sk', 'coverage_code(50)', 'coverage_name(255)', 'coverage_type_cd(50)',
        'coverage_limit_amt', 'deductible_amt', 'effective_dt', 'expiration_dt'
    ]),
    ('service_request', [
        'service_request_sk', 'party_sk', 'policy_sk', 'request_number(100)', 'request_type_cd(50)',
        'request_status_cd(20)', 'opened_dtm', 'closed_dtm', 'resolution_hrs int'
    ]),
    ('fact_service_request', [
        'service_fact_sk', 'date_sk', 'party_sk', 'policy_sk', 'service_request_sk', 'resolution_hrs int',
        'request_count int'
    ]),
    ('fact_claim', [
        'claim_sk', 'enterprise_claim_id(100)', 'policy_sk', 'party_sk', 'claim_number(100)', 'claim_type_cd(50)',
        'claim_status_cd(20)', 'loss_dt', 'reported_dt', 'closed_dt', 'claimed_amt', 'approved_amt', 'settlement_amt',
        'fraud_ind(1)'
    ]),
    ('claim_payment', [
        'payment_sk', 'claim_sk', 'payment_number(100)', 'payment_amt', 'payment_dt', 'payment_status_cd(20)',
        'payment_type_cd(20)'
    ]),
    ('call_types', [
        'call_type_sk', 'call_type_cd(32)', 'call_type_name(255)', 'call_category_cd int', 'active_ind int'
    ]),
    ('route_call_details', [
        'route_call_sk', 'contact_id(100)', 'customer_sk', 'call_type_sk', 'routing_queue_cd(100)',
        'routing_profile_cd(100)', 'channel_cd(20)', 'call_start_dtm', 'call_end_dtm', 'total_duration_sec int',
        'transfer_ind(1)'
    ]),
    ('terminate_calls', [
        'termination_call_sk', 'route_call_sk', 'contact_id', 'termination_reason_cd', 'disconnect_party_cd',
        'call_outcome_cd', 'termination_dtm'
    ]),
    ('agents', [
        'agent_sk', 'agent_id(100)', 'agent_name(255)', 'team_name(100)', 'manager_name(255)', 'agent_status_cd(20)',
        'region_cd(50)'
    ]),
    ('agent_event_details', [
        'agent_event_sk', 'contact_id', 'agent_sk', 'route_call_sk', 'event_type_cd', 'event_start_dtm',
        'event_end_dtm', 'event_duration_sec int'
    ])
) AS entity(table_name, specs));

CREATE VIEW csv_lines AS
SELECT * EXCLUDE (parsed), parsed[1] AS names, parsed[2] AS fields, trim(line_text, ' ') = '' AS blank
FROM (
    SELECT *, [
        [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN [header_text, line_text]
    ] AS parsed
    FROM landing_lines
);

-- One row per line and column of its header, with the types that the value fits.
CREATE VIEW csv_cells AS
SELECT *, lower(header_name) AS column_name,
    regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL AS is_int,
    regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(value, '-?[0-9]{1,16}([.][0-9]{1,2})?') AS is_decimal,
    regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(value AS DATE) IS NOT NULL AS is_date,
    regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL AS is_timestamp
FROM (
    SELECT line_id, source_name, file_name, header_text, load_dt, blank, place,
        names[place] AS header_name, CASE WHEN NOT blank THEN fields[place] END AS value
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM csv_lines)
)
WHERE header_name IS NOT NULL;

-- One row per record of a CSV entity and declared column. `value` is null if `raw_value` does not fit.
CREATE VIEW csv_values AS
SELECT line.line_id, line.source_name, line.file_name, line.header_text, line.load_dt,
    declared.column_name, data_type, max_length, cell.value AS raw_value,
    CASE WHEN CASE data_type
        WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint WHEN 'decimal' THEN is_decimal
        WHEN 'date' THEN is_date WHEN 'timestamp' THEN is_timestamp ELSE true
    END THEN cell.value END AS value
FROM csv_lines line
JOIN declared_columns declared ON declared.table_name = line.source_name
LEFT JOIN csv_cells cell ON cell.line_id = line.line_id AND cell.column_name = declared.column_name
WHERE NOT line.blank AND line.source_name IN (SELECT table_name FROM entities WHERE NOT core);

CREATE VIEW coverage AS
SELECT
    (max(value) FILTER (column_name = 'coverage_sk'))::BIGINT AS coverage_sk,
    (max(value) FILTER (column_name = 'policy_sk'))::BIGINT AS policy_sk,
    (max(value) FILTER (column_name = 'coverage_code')) AS coverage_code,
    (max(value) FILTER (column_name = 'coverage_name')) AS coverage_name,
    (max(value) FILTER (column_name = 'coverage_type_cd')) AS coverage_type_cd,
    (max(value) FILTER (column_name = 'coverage_limit_amt'))::DECIMAL(18, 2) AS coverage_limit_amt,
    (max(value) FILTER (column_name = 'deductible_amt'))::DECIMAL(18, 2) AS deductible_amt,
    (max(value) FILTER (column_name = 'effective_dt'))::DATE AS effective_dt,
    (max(value) FILTER (column_name = 'expiration_dt'))::DATE AS expiration_dt,
    load_dt, line_id
FROM csv_values
WHERE source_name = 'coverage'
GROUP BY line_id, load_dt;

CREATE VIEW service_request AS
SELECT
    (max(value) FILTER (column_name = 'service_request_sk'))::BIGINT AS service_request_sk,
    (max(value) FILTER (column_name = 'party_sk'))::BIGINT AS party_sk,
    (max(value) FILTER (column_name = 'policy_sk'))::BIGINT AS policy_sk,
    (max(value) FILTER (column_name = 'request_number')) AS request_number,
    (max(value) FILTER (column_name = 'request_type_cd')) AS request_type_cd,
    (max(value) FILTER (column_name = 'request_status_cd')) AS request_status_cd,
    (max(value) FILTER (column_name = 'opened_dtm'))::TIMESTAMP AS opened_dtm,
    (max(value) FILTER (column_name = 'closed_dtm'))::TIMESTAMP AS closed_dtm,
    (max(value) FILTER (column_name = 'resolution_hrs'))::INTEGER AS resolution_hrs,
    load_dt, line_id
FROM csv_values
WHERE source_name = 'service_request'
GROUP BY line_id, load_dt;

CREATE VIEW fact_service_request AS
SELECT
    (max(value) FILTER (column_name = 'service_fact_sk'))::BIGINT AS service_fact_sk,
    (max(value) FILTER (column_name = 'date_sk'))::BIGINT AS date_sk,
    (max(value) FILTER (column_name = 'party_sk'))::BIGINT AS party_sk,
    (max(value) FILTER (column_name = 'policy_sk'))::BIGINT AS policy_sk,
    (max(value) FILTER (column_name = 'service_request_sk'))::BIGINT AS service_request_sk,
    (max(value) FILTER (column_name = 'resolution_hrs'))::INTEGER AS resolution_hrs,
    (max(value) FILTER (column_name = 'request_count'))::INTEGER AS request_count,
    load_dt, line_id
FROM csv_values
WHERE source_name = 'fact_service_request'
GROUP BY line_id, load_dt;

-- The latest row of each key. In descending order DuckDB puts nulls last, so they rank lowest.
CREATE VIEW latest_party AS
SELECT * FROM party WHERE party_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY party_sk ORDER BY
    load_dt DESC, enterprise_customer_id DESC, party_bk DESC, party_name DESC, first_name DESC, last_name DESC,
    date_of_birth DESC, email_address DESC, phone_number DESC, party_status_cd DESC, party_type_cd DESC,
    preferred_language_cd DESC, effective_dtm DESC, expiry_dtm DESC, current_ind DESC, created_dtm DESC,
    updated_dtm DESC);

CREATE VIEW latest_policies AS
SELECT * FROM policies WHERE policy_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY policy_sk ORDER BY
    load_dt DESC, enterprise_policy_id DESC, policy_bk DESC, party_sk DESC, product_sk DESC, property_sk DESC,
    policy_number DESC, policy_type_cd DESC, policy_status_cd DESC, policy_start_dt DESC, policy_end_dt DESC,
    annual_premium_amt DESC, effective_dtm DESC, expiry_dtm DESC, current_ind DESC);

CREATE VIEW latest_product AS
SELECT * FROM product WHERE product_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY product_sk ORDER BY
    load_dt DESC, enterprise_product_id DESC, product_bk DESC, product_code DESC, product_name DESC,
    product_category_cd DESC, lob_cd DESC, active_ind DESC, effective_dt DESC);

CREATE VIEW latest_coverage AS
SELECT * EXCLUDE (line_id) FROM coverage WHERE coverage_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY coverage_sk ORDER BY
    load_dt DESC, policy_sk DESC, coverage_code DESC, coverage_name DESC, coverage_type_cd DESC,
    coverage_limit_amt DESC, deductible_amt DESC, effective_dt DESC, expiration_dt DESC);

CREATE VIEW latest_service_request AS
SELECT * EXCLUDE (line_id) FROM service_request WHERE service_request_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY service_request_sk ORDER BY
    load_dt DESC, party_sk DESC, policy_sk DESC, request_number DESC, request_type_cd DESC, request_status_cd DESC,
    opened_dtm DESC, closed_dtm DESC, resolution_hrs DESC);

CREATE VIEW latest_fact_service_request AS
SELECT * EXCLUDE (line_id) FROM fact_service_request WHERE service_fact_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY service_fact_sk ORDER BY
    load_dt DESC, date_sk DESC, party_sk DESC, policy_sk DESC, service_request_sk DESC, resolution_hrs DESC,
    request_count DESC);

CREATE VIEW latest_fact_claim AS
SELECT * FROM fact_claim WHERE claim_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY claim_sk ORDER BY
    load_dt DESC, enterprise_claim_id DESC, policy_sk DESC, party_sk DESC, claim_number DESC, claim_type_cd DESC,
    claim_status_cd DESC, loss_dt DESC, reported_dt DESC, closed_dt DESC, claimed_amt DESC, approved_amt DESC,
    settlement_amt DESC, fraud_ind DESC);

CREATE VIEW latest_claim_payment AS
SELECT * FROM claim_payment WHERE payment_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY payment_sk ORDER BY
    load_dt DESC, claim_sk DESC, payment_number DESC, payment_amt DESC, payment_dt DESC, payment_status_cd DESC,
    payment_type_cd DESC);

CREATE VIEW latest_call_types AS
SELECT * FROM call_types WHERE call_type_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY call_type_sk ORDER BY
    load_dt DESC, call_type_cd DESC, call_type_name DESC, call_category_cd DESC, active_ind DESC);

CREATE VIEW latest_route_call_details AS
SELECT * FROM route_call_details WHERE route_call_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY route_call_sk ORDER BY
    load_dt DESC, contact_id DESC, customer_sk DESC, call_type_sk DESC, routing_queue_cd DESC,
    routing_profile_cd DESC, channel_cd DESC, call_start_dtm DESC, call_end_dtm DESC, total_duration_sec DESC,
    transfer_ind DESC);

CREATE VIEW latest_terminate_calls AS
SELECT * FROM terminate_calls WHERE termination_call_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY termination_call_sk ORDER BY
    load_dt DESC, route_call_sk DESC, contact_id DESC, termination_reason_cd DESC, disconnect_party_cd DESC,
    call_outcome_cd DESC, termination_dtm DESC);

CREATE VIEW latest_agents AS
SELECT * FROM agents WHERE agent_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY agent_sk ORDER BY
    load_dt DESC, agent_id DESC, agent_name DESC, team_name DESC, manager_name DESC, agent_status_cd DESC,
    region_cd DESC);

CREATE VIEW latest_agent_event_details AS
SELECT * FROM agent_event_details WHERE agent_event_sk IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY agent_event_sk ORDER BY
    load_dt DESC, contact_id DESC, agent_sk DESC, route_call_sk DESC, event_type_cd DESC, event_start_dtm DESC,
    event_end_dtm DESC, event_duration_sec DESC);

-- Every row of the core entities, with its columns as a JSON document.
CREATE VIEW core_rows AS
SELECT 'party' AS table_name, party_sk AS key, load_dt, to_json(t) AS doc FROM party t
UNION ALL SELECT 'policies', policy_sk, load_dt, to_json(t) FROM policies t
UNION ALL SELECT 'product', product_sk, load_dt, to_json(t) FROM product t
UNION ALL SELECT 'fact_claim', claim_sk, load_dt, to_json(t) FROM fact_claim t
UNION ALL SELECT 'claim_payment', payment_sk, load_dt, to_json(t) FROM claim_payment t
UNION ALL SELECT 'call_types', call_type_sk, load_dt, to_json(t) FROM call_types t
UNION ALL SELECT 'route_call_details', route_call_sk, load_dt, to_json(t) FROM route_call_details t
UNION ALL SELECT 'terminate_calls', termination_call_sk, load_dt, to_json(t) FROM terminate_calls t
UNION ALL SELECT 'agents', agent_sk, load_dt, to_json(t) FROM agents t
UNION ALL SELECT 'agent_event_details', agent_event_sk, load_dt, to_json(t) FROM agent_event_details t;

CREATE VIEW entity_rows AS
SELECT * FROM core_rows
UNION ALL SELECT 'coverage', coverage_sk, load_dt, to_json(t) FROM coverage t
UNION ALL SELECT 'service_request', service_request_sk, load_dt, to_json(t) FROM service_request t
UNION ALL SELECT 'fact_service_request', service_fact_sk, load_dt, to_json(t) FROM fact_service_request t;

-- The documents of the core rows that have a text longer than declared.
CREATE VIEW overlong_rows AS
SELECT DISTINCT table_name, doc
FROM core_rows JOIN declared_columns USING (table_name)
WHERE length(doc ->> column_name) > max_length;

CREATE VIEW core_nodes AS
SELECT table_name, label, key, min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt
FROM core_rows JOIN entities USING (table_name)
WHERE key IS NOT NULL
GROUP BY ALL;

-- One row per child row and relationship.
CREATE VIEW core_children AS
SELECT child.*, parent.key IS NOT NULL AS parent_exists, parent_key IS NOT NULL AND child_key IS NOT NULL AS keyed
FROM (
    SELECT relationships.*, (doc ->> child_column)::BIGINT AS parent_key, key AS child_key, load_dt
    FROM core_rows JOIN relationships ON child_table = table_name
) child
LEFT JOIN core_nodes parent ON parent.table_name = parent_table AND parent.key = parent_key;

CREATE VIEW core_edges AS
SELECT DISTINCT rel_type, parent_label, parent_key, child_label, child_key
FROM core_children
WHERE keyed AND parent_exists;

CREATE VIEW all_nodes AS
SELECT table_name, label, key, min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt
FROM entity_rows JOIN entities USING (table_name)
WHERE key IS NOT NULL
GROUP BY ALL;

CREATE VIEW all_children AS
SELECT child.*, parent.key IS NOT NULL AS parent_exists, parent_key IS NOT NULL AND child_key IS NOT NULL AS keyed
FROM (
    SELECT relationships.*, (doc ->> child_column)::BIGINT AS parent_key, key AS child_key, load_dt
    FROM entity_rows JOIN relationships ON child_table = table_name
) child
LEFT JOIN all_nodes parent ON parent.table_name = parent_table AND parent.key = parent_key;

CREATE VIEW all_edges AS
SELECT DISTINCT rel_type, parent_label, parent_key, child_label, child_key
FROM all_children
WHERE keyed AND parent_exists;

-- The edges between customers, policies, claims, payments and calls in both directions, as 'label:id'.
CREATE VIEW customer_side_links AS
SELECT unnest([parent, child]) AS node, unnest([child, parent]) AS neighbour
FROM (
    SELECT parent_label || ':' || parent_key AS parent, child_label || ':' || child_key AS child
    FROM core_edges
    WHERE parent_label NOT IN ('Product', 'CallType', 'Agent')
);

-- Whether calls and terminations match one to one.
CREATE VIEW gate AS
SELECT NOT EXISTS (
    SELECT 1
    FROM (SELECT DISTINCT route_call_sk AS call FROM route_call_details WHERE route_call_sk IS NOT NULL)
    FULL JOIN terminate_calls ON route_call_sk = call
    GROUP BY call
    HAVING call IS NULL OR count(*) <> 1 OR count(termination_call_sk) <> 1
) AS passed;

CREATE VIEW call_center_sources AS
SELECT * FROM (VALUES
    ('cc_agents', 'Agent', 'tid'),
    ('cc_call_types', 'CallType', 'ctid'),
    ('cc_agent_events', 'AgentEvent', 'rkey'),
    ('cc_routes', 'Recovery', 'recoverykey'),
    ('cc_calls', 'Call', 'rcalkey')
) AS source(source_name, label, key_column);

-- The call-centre records that have a key.
CREATE VIEW call_center_records AS
SELECT label, value AS id, line_id,
    row_number() OVER (PARTITION BY label, value ORDER BY load_dt DESC, line_id DESC) = 1 AS is_last
FROM csv_cells JOIN call_center_sources USING (source_name)
WHERE column_name = key_column AND value IS NOT NULL;

-- One row per call-centre record and existing node that it refers to.
CREATE VIEW call_center_links AS
SELECT rel_type,
    if(rel_type = 'HANDLED', parent_label, label) AS src_label, if(rel_type = 'HANDLED', value, id) AS src_id,
    if(rel_type = 'HANDLED', label, parent_label) AS dst_label, if(rel_type = 'HANDLED', id, value) AS dst_id
FROM call_center_records
JOIN csv_cells USING (line_id)
JOIN (VALUES
    ('HANDLED', 'Call', 'agntsklltrgtid', 'Agent'),
    ('HAS_CALL_TYPE', 'Call', 'ctid', 'CallType'),
    ('HAS_CALL_TYPE', 'Recovery', 'calltypeid', 'CallType')
) AS link(rel_type, label, column_name, parent_label) USING (label, column_name)
WHERE EXISTS (SELECT 1 FROM call_center_records parent WHERE parent.label = parent_label AND parent.id = value);

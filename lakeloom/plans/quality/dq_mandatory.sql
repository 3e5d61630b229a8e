SELECT table_name, key AS key_value, load_dt,
    [name FOR name IN required IF (doc ->> name) IS NULL] AS missing_columns,
    if(key IS NULL, 'Critical', 'High') AS severity, if(key IS NULL, 'reject', 'quarantine') AS disposition
FROM core_rows
JOIN (VALUES
    ('party', ['party_sk', 'party_bk', 'party_name']),
    ('policies', ['policy_sk', 'party_sk', 'product_sk', 'policy_number', 'policy_start_dt']),
    ('fact_claim', ['claim_sk', 'policy_sk', 'loss_dt', 'claimed_amt'])
) AS mandatory(table_name, required) USING (table_name)
WHERE len(missing_columns) > 0

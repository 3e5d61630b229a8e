WITH versions(table_name, key_value, business_key, effective_dtm, given_end, given_flag) AS (
    SELECT 'party', party_sk, party_bk, effective_dtm, expiry_dtm, current_ind FROM latest_party
    UNION ALL
    SELECT 'policies', policy_sk, policy_bk, effective_dtm, expiry_dtm, current_ind FROM latest_policies
)
SELECT table_name, key_value, business_key, row_number() OVER history AS version_no, effective_dtm,
    lead(effective_dtm) OVER history AS expiry_dtm, if(expiry_dtm IS NULL, 'Y', 'N') AS current_ind,
    expiry_dtm IS DISTINCT FROM if(given_end::DATE = '2199-12-31', NULL, given_end)
        OR current_ind IS DISTINCT FROM given_flag AS repaired
FROM versions
WHERE business_key IS NOT NULL AND effective_dtm IS NOT NULL
WINDOW history AS (PARTITION BY table_name, business_key ORDER BY effective_dtm, key_value)

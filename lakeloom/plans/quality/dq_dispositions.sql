WITH checked AS (
    SELECT *, claim_sk IS NULL OR policy_sk IS NULL OR claimed_amt IS NULL AS incomplete,
        to_json(claim) IN (SELECT doc FROM overlong_rows) AS overlong,
        policy_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_sk = claim.policy_sk) AS orphan
    FROM fact_claim claim
), ranked AS (
    SELECT *, NOT (incomplete OR overlong) AND 1 < row_number() OVER (
        PARTITION BY claim_sk, incomplete OR overlong
        ORDER BY load_dt DESC, enterprise_claim_id DESC, policy_sk DESC, party_sk DESC, claim_number DESC,
            claim_type_cd DESC, claim_status_cd DESC, loss_dt DESC, reported_dt DESC, closed_dt DESC, claimed_amt DESC,
            approved_amt DESC, settlement_amt DESC, fraud_ind DESC
    ) AS superseded
    FROM checked
)
SELECT claim_sk, policy_sk, claimed_amt, load_dt,
    list_where(
        ['ENG_DQ_R01', 'ENG_DQ_R02', 'ENG_DQ_R05', 'ENG_DQ_REF02'], [incomplete, overlong, superseded, orphan]
    ) AS failed_rules,
    CASE
        WHEN incomplete THEN 'reject' WHEN overlong THEN 'quarantine' WHEN superseded THEN 'deduplicate'
        WHEN orphan THEN 'flag' ELSE 'accept'
    END AS disposition
FROM ranked

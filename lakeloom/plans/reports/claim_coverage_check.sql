SELECT claim_sk, policy_sk, claimed_amt, count(*) FILTER (in_force) AS covers_in_force,
    (sum(coverage_limit_amt) FILTER (in_force))::DECIMAL(28, 2) AS limit_amt,
    CASE
        WHEN policy_sk IS NULL OR loss_dt IS NULL THEN 'unknown'
        WHEN count(coverage_sk) = 0 THEN 'no_cover'
        WHEN covers_in_force = 0 THEN 'not_in_force'
        WHEN claimed_amt > limit_amt THEN 'over_limit'
        ELSE 'covered'
    END AS status
FROM (
    SELECT *, effective_dt <= loss_dt AND (expiration_dt IS NULL OR expiration_dt >= loss_dt) AS in_force
    FROM latest_fact_claim LEFT JOIN latest_coverage USING (policy_sk)
)
GROUP BY claim_sk, policy_sk, claimed_amt, loss_dt

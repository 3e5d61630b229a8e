SELECT claim_sk, claim.policy_sk, in_force.policy_sk AS in_force_sk, in_force.annual_premium_amt,
    CASE
        WHEN linked.policy_bk IS NULL OR loss_dt IS NULL THEN 'unknown'
        WHEN in_force.policy_sk IS NULL THEN 'none_in_force'
        WHEN in_force.policy_sk = claim.policy_sk THEN 'same'
        ELSE 'other'
    END AS status
FROM latest_fact_claim claim
LEFT JOIN latest_policies linked ON linked.policy_sk = claim.policy_sk
LEFT JOIN latest_policies in_force
    ON in_force.policy_bk = linked.policy_bk
    AND in_force.effective_dtm <= loss_dt
    AND coalesce(in_force.expiry_dtm, TIMESTAMP 'infinity') > loss_dt
QUALIFY row_number() OVER (PARTITION BY claim_sk ORDER BY in_force.effective_dtm DESC, in_force.policy_sk DESC) = 1

SELECT claim_sk::VARCHAR AS id, claim.*,
    CASE
        WHEN load_dt <= DATE '2024-09-30' THEN 'kept' WHEN first_load_dt <= DATE '2024-09-30' THEN 'replaced'
        ELSE 'inserted'
    END AS action
FROM latest_fact_claim claim
JOIN (SELECT claim_sk, min(load_dt) AS first_load_dt FROM fact_claim GROUP BY claim_sk) USING (claim_sk)

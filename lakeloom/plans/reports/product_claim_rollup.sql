WITH per_product AS (
    SELECT product_sk, coalesce(nullif(upper(trim(lob_cd, ' ')), ''), 'UNKNOWN') AS lob_cd,
        (SELECT count(*) FROM latest_policies v WHERE v.product_sk = p.product_sk) AS versions,
        (SELECT count(*) FROM latest_policies v JOIN latest_fact_claim USING (policy_sk)
            WHERE v.product_sk = p.product_sk) AS claims,
        (SELECT sum(claimed_amt) FROM latest_policies v JOIN latest_fact_claim USING (policy_sk)
            WHERE v.product_sk = p.product_sk) AS claimed,
        (SELECT sum(payment_amt)
            FROM latest_policies v JOIN latest_fact_claim USING (policy_sk) JOIN latest_claim_payment USING (claim_sk)
            WHERE v.product_sk = p.product_sk AND upper(trim(payment_status_cd, ' ')) = 'PAID') AS paid
    FROM latest_product p
)
SELECT CASE grouping(lob_cd, product_sk) WHEN 0 THEN 'product' WHEN 1 THEN 'lob' ELSE 'total' END AS rollup_level,
    lob_cd, product_sk, coalesce(sum(versions), 0)::BIGINT AS policy_versions,
    coalesce(sum(claims), 0)::BIGINT AS claim_count, coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed_amt,
    coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid_amt
FROM per_product
GROUP BY ROLLUP (lob_cd, product_sk)

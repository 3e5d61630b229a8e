WITH paid AS (
    SELECT claim_sk, count(*) AS n, sum(payment_amt) AS amount
    FROM latest_claim_payment
    WHERE claim_sk IS NOT NULL AND upper(trim(payment_status_cd, ' ')) = 'PAID'
    GROUP BY claim_sk
)
SELECT claim_sk, settlement_amt, coalesce(n, 0) AS payments, coalesce(amount, 0)::DECIMAL(28, 2) AS paid_amt,
    (paid_amt - coalesce(settlement_amt, 0))::DECIMAL(29, 2) AS difference,
    CASE
        WHEN load_dt IS NULL THEN 'no_claim' WHEN difference > 0 THEN 'overpaid' WHEN difference < 0 THEN 'underpaid'
        ELSE 'balanced'
    END AS status
FROM latest_fact_claim FULL JOIN paid USING (claim_sk)

SELECT payment_sk, claim_sk, payment_amt, load_dt,
    CASE
        WHEN payment_sk IS NULL THEN 'reject'
        WHEN claim_sk IS NULL OR payment_amt IS NULL OR payment_dt IS NULL OR length(payment_number) > 100
            OR length(payment_status_cd) > 20 OR length(payment_type_cd) > 20 THEN 'quarantine'
        WHEN NOT EXISTS (SELECT 1 FROM fact_claim claim WHERE claim.claim_sk = payment.claim_sk) THEN 'flag'
        ELSE 'accept'
    END AS disposition
FROM claim_payment payment

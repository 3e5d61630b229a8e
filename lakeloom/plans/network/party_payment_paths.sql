SELECT owns.parent_key AS party_sk, claims.parent_key AS policy_sk, pays.parent_key AS claim_sk,
    payment_sk, payment_amt, payment_dt
FROM core_edges owns
JOIN core_edges claims ON claims.parent_key = owns.child_key AND claims.rel_type = 'GENERATES_CLAIM'
JOIN core_edges pays ON pays.parent_key = claims.child_key AND pays.rel_type = 'HAS_PAYMENT'
JOIN latest_claim_payment ON payment_sk = pays.child_key
WHERE owns.rel_type = 'OWNS'

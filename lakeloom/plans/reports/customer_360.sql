WITH owned AS (
    SELECT party_bk, policy_bk, policy_sk FROM latest_party JOIN latest_policies USING (party_sk)
), claimed AS (
    SELECT party_bk, claimed_amt FROM owned JOIN latest_fact_claim USING (policy_sk)
), raised AS (
    SELECT party_bk FROM latest_party JOIN latest_service_request USING (party_sk)
), called AS (
    SELECT party_bk, call_start_dtm FROM latest_party JOIN latest_route_call_details ON customer_sk = party_sk
)
SELECT party_bk, party_name,
    (SELECT count(DISTINCT policy_bk) FROM owned x WHERE x.party_bk = p.party_bk) AS policy_count,
    (SELECT count(*) FROM claimed x WHERE x.party_bk = p.party_bk) AS claim_count,
    (SELECT coalesce(sum(x.claimed_amt), 0) FROM claimed x WHERE x.party_bk = p.party_bk)::DECIMAL(28, 2)
        AS claimed_amt,
    (SELECT count(*) FROM raised x WHERE x.party_bk = p.party_bk) AS request_count,
    (SELECT count(*) FROM called x WHERE x.party_bk = p.party_bk) AS call_count,
    (SELECT max(call_start_dtm) FROM called x WHERE x.party_bk = p.party_bk) AS last_call_dtm
FROM latest_party p
WHERE party_bk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY party_bk ORDER BY effective_dtm DESC, party_sk DESC) = 1

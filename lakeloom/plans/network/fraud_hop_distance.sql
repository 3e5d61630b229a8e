WITH RECURSIVE reached(node, hops, nearest_claim_sk) USING KEY (node) AS (
    SELECT DISTINCT 'FactClaim:' || claim_sk, 0, claim_sk
    FROM fact_claim
    WHERE claim_sk IS NOT NULL AND upper(trim(fraud_ind, ' ')) = 'Y'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_claim_sk)
    FROM reached JOIN customer_side_links USING (node)
    ANTI JOIN recurring.reached known ON known.node = neighbour
    GROUP BY neighbour
)
SELECT split_part(node, ':', 1) AS label, split_part(node, ':', 2) AS id, hops, nearest_claim_sk FROM reached

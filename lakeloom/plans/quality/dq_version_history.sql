WITH history(table_name, business_key, key, effective_dtm, expiry_dtm, current_ind) AS (
    SELECT 'party', party_bk, party_sk, effective_dtm, expiry_dtm, current_ind FROM latest_party
    UNION ALL
    SELECT 'policies', policy_bk, policy_sk, effective_dtm, expiry_dtm, current_ind FROM latest_policies
), ordered AS (
    SELECT *, coalesce(expiry_dtm, TIMESTAMP 'infinity') AS ends,
        lead(effective_dtm) OVER (PARTITION BY table_name, business_key ORDER BY effective_dtm, key) AS next_starts
    FROM history
    WHERE business_key IS NOT NULL AND effective_dtm IS NOT NULL
)
SELECT table_name, business_key, count(*) AS versions,
    count(*) FILTER (upper(trim(current_ind, ' ')) = 'Y') AS current_versions,
    count(*) FILTER (ends < next_starts) AS gaps,
    count(*) FILTER (ends > next_starts) AS "overlaps",
    count(*) FILTER (ends < effective_dtm) AS reversed_periods
FROM ordered
GROUP BY table_name, business_key
HAVING current_versions <> 1 OR gaps > 0 OR "overlaps" > 0 OR reversed_periods > 0

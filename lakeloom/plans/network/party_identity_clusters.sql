WITH RECURSIVE identifiers AS (
    SELECT DISTINCT party_sk, unnest([
        'key:' || nullif(party_bk, ''),
        CASE WHEN email LIKE '%@%' AND email <> 'none@unknown.example' THEN 'email:' || email END,
        CASE WHEN length(phone) >= 7 AND trim(phone, '0') <> '' THEN 'phone:' || phone END
    ]) AS identifier
    FROM (
        SELECT *, lower(trim(email_address, ' ')) AS email, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
        FROM party
    )
    WHERE party_sk IS NOT NULL
), connected AS (
    SELECT party_sk, party_sk AS other FROM identifiers
    UNION
    SELECT connected.party_sk, theirs.party_sk
    FROM connected JOIN identifiers ours ON ours.party_sk = other JOIN identifiers theirs USING (identifier)
)
SELECT party_sk, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY party_sk

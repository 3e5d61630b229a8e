WITH mapped AS (
    SELECT party_sk AS party_id, nullif(trim(enterprise_customer_id, ' '), '') AS customer_id,
        nullif(trim(party_name, ' '), '') AS name, nullif(upper(trim(party_type_cd, ' ')), '') AS party_type,
        nullif(lower(trim(email_address, ' ')), '') AS email, date_of_birth AS birth_date, load_dt
    FROM party
)
SELECT * EXCLUDE (load_dt),
    [violation FOR violation IN [
        CASE WHEN party_id IS NULL OR customer_id IS NULL THEN 'id' END,
        CASE WHEN name IS NULL OR length(name) > 255 THEN 'name' END,
        CASE WHEN coalesce(party_type, '') NOT IN ('PERSON', 'ORGANIZATION') THEN 'type' END,
        CASE WHEN email LIKE '% %' OR email LIKE '%@%@%' OR email NOT LIKE '_%@%_' THEN 'email' END,
        CASE WHEN birth_date > load_dt THEN 'birth_date' END
    ] IF violation IS NOT NULL] AS violations,
    len(violations) = 0 AS conforms
FROM mapped

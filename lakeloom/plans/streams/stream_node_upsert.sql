SELECT party_sk::VARCHAR AS id, party_name, last_name, email_address, party_status_cd, preferred_language_cd, load_dt,
    (SELECT count(*) FROM party WHERE party.party_sk = node.party_sk) AS rows_seen
FROM latest_party node

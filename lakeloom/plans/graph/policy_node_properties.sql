SELECT policy_sk::VARCHAR AS id, * REPLACE (
    policy_start_dt::VARCHAR AS policy_start_dt,
    policy_end_dt::VARCHAR AS policy_end_dt,
    annual_premium_amt::VARCHAR::DOUBLE AS annual_premium_amt,
    replace(strftime(effective_dtm, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS effective_dtm,
    replace(strftime(expiry_dtm, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS expiry_dtm,
    load_dt::VARCHAR AS load_dt
)
FROM policies
WHERE policy_sk IS NOT NULL

SELECT DISTINCT * EXCLUDE (load_dt) FROM agent_event_details WHERE agent_event_sk IS NOT NULL

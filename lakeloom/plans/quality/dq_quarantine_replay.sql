SELECT rel_type, parent_key, child_key, load_dt AS held_dt, first_load_dt AS released_dt,
    (first_load_dt - load_dt)::INTEGER AS days_held, if(parent_exists, 'released', 'waiting') AS status
FROM core_children LEFT JOIN core_nodes ON table_name = parent_table AND key = parent_key
WHERE rel_type IN ('HAS_PAYMENT', 'HAS_AGENT_EVENT') AND keyed AND (NOT parent_exists OR first_load_dt > load_dt)

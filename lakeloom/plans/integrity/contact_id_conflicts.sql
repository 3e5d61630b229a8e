SELECT table_name, child_key, route_call_sk, child.contact_id AS child_contact_id, routed.contact_id AS call_contact_id,
    (SELECT min(other.route_call_sk) FROM latest_route_call_details other
        WHERE upper(trim(other.contact_id, ' ')) = upper(trim(child.contact_id, ' '))) AS suggested_call_sk
FROM (
    SELECT 'terminate_calls' AS table_name, termination_call_sk AS child_key, route_call_sk, contact_id
    FROM latest_terminate_calls
    UNION ALL
    SELECT 'agent_event_details', agent_event_sk, route_call_sk, contact_id FROM latest_agent_event_details
) child
JOIN latest_route_call_details routed USING (route_call_sk)
WHERE nullif(upper(trim(child.contact_id, ' ')), '') <> nullif(upper(trim(routed.contact_id, ' ')), '')

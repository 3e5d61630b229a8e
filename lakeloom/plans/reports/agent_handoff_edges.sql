WITH steps AS (
    SELECT route_call_sk, lag(agent_sk) OVER in_call AS from_agent_sk, agent_sk AS to_agent_sk,
        lag(team_name) OVER in_call = team_name AS same_team
    FROM latest_agent_event_details JOIN latest_agents USING (agent_sk)
    WHERE route_call_sk IS NOT NULL AND event_start_dtm IS NOT NULL
    WINDOW in_call AS (PARTITION BY route_call_sk ORDER BY event_start_dtm, agent_event_sk)
)
SELECT from_agent_sk, to_agent_sk, count(*) AS handoffs, count(DISTINCT route_call_sk) AS calls, same_team
FROM steps
WHERE from_agent_sk <> to_agent_sk
GROUP BY ALL

WITH
-- include calls
SELECT centre_id, hour(ts)::INT AS hour, count(*) FILTER (direction = 'in') AS inbound,
       count(DISTINCT (agent_id, ts::DATE)) FILTER (agent_id IS NOT NULL) AS agent_hours,
       inbound / nullif(agent_hours, 0) AS inbound_per_agent_hour, avg(missed) AS missed_share, avg(wait) AS mean_wait
FROM calls
GROUP BY centre_id, hour

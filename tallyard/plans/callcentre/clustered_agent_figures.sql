-- The agents that agent_clusters groups, and the figures it groups them by.
WITH
-- include calls
SELECT agent_id, avg(missed) AS missed_share, avg(wait) AS mean_wait
FROM calls
WHERE agent_id IS NOT NULL AND missed IS NOT NULL AND wait IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10

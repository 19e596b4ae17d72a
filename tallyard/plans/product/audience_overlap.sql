WITH
-- include activity
weeks AS (
  SELECT date_trunc('week', ts)::DATE AS week_start, user_id, list(DISTINCT log) AS logs
  FROM activity WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, count(*) FILTER (logs = ['feed']) AS feed_only,
       count(*) FILTER (logs = ['messenger']) AS messenger_only, count(*) FILTER (len(logs) = 2) AS shared_users,
       count(*) AS total_users, shared_users / total_users AS shared_share
FROM weeks
GROUP BY week_start

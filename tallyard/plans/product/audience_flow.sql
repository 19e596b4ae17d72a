WITH weeks AS (SELECT DATE '2024-01-01' + 7 * i::INT AS week_start FROM range(9) steps(i)),
users AS (
  SELECT user_id, list(DISTINCT date_trunc('week', ts)::DATE) AS active
  FROM feed_actions WHERE user_id IS NOT NULL AND ts >= '2024-01-01' AND ts < '2024-03-04' GROUP BY ALL
)
SELECT week_start,
       count(*) FILTER (week_start IN active) AS active_users,
       count(*) FILTER (week_start = list_min(active)) AS new_users,
       count(*) FILTER (week_start IN active AND week_start - 7 IN active) AS retained_users,
       active_users - new_users - retained_users AS resurrected_users,
       count(*) FILTER (week_start NOT IN active AND week_start - 7 IN active) AS churned_users
FROM weeks LEFT JOIN users ON true
GROUP BY week_start

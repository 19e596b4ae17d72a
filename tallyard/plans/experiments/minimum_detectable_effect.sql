WITH recent_feed AS (
  SELECT user_id, count(*) FILTER (action_type = 'view') AS views, count(*) FILTER (action_type = 'like') AS likes
  FROM (SELECT DISTINCT * FROM feed_actions WHERE ts >= '2024-02-19' AND ts < '2024-03-04')
  GROUP BY ALL
),
recent_orders AS (
  SELECT user_id, sum(revenue) AS revenue, 1 AS buyer
  FROM (SELECT DISTINCT * FROM purchases WHERE ts >= '2024-02-19' AND ts < '2024-03-04' AND revenue > 0)
  GROUP BY user_id
),
observations AS (
  SELECT os, unnest(['views', 'likes', 'revenue', 'buyer']) AS metric, unnest([views, likes, revenue, buyer]) AS value
  FROM app_users LEFT JOIN recent_feed USING (user_id) LEFT JOIN recent_orders USING (user_id)
  WHERE signed_up_at < '2024-02-19'
)
SELECT os, metric, count(*) AS users, avg(coalesce(value, 0)) AS mean, stddev_samp(coalesce(value, 0)) AS sd,
       2.801585 * sd * sqrt(4 / users) AS mde, mde / nullif(mean, 0) AS relative_mde,
       ceil(2 * (2.801585 * sd / (0.05 * nullif(mean, 0))) ** 2)::BIGINT AS users_per_arm
FROM observations
GROUP BY os, metric

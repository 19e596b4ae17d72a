WITH actions AS (
  SELECT DISTINCT f.*, os, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket
  FROM feed_actions f LEFT JOIN app_users USING (user_id)
  WHERE ts >= '2024-01-01' AND ts < '2024-03-04'
),
counts AS (
  SELECT s.os, bucket_start, count(DISTINCT user_id) AS users,
         count(*) FILTER (action_type = 'view') AS views, count(*) FILTER (action_type = 'like') AS likes
  FROM (SELECT DISTINCT os FROM actions) s
  CROSS JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-04', INTERVAL 15 MINUTE) steps(bucket_start)
  LEFT JOIN actions a ON a.os IS NOT DISTINCT FROM s.os AND bucket = bucket_start
  GROUP BY ALL
)
SELECT os, bucket_start, unnest(['users', 'views', 'likes', 'ctr']) AS metric,
       unnest([users, views, likes, likes / nullif(views, 0)]) AS value
FROM counts

WITH
-- include hours
actions AS (
  SELECT DISTINCT f.*, city FROM feed_actions f LEFT JOIN app_users USING (user_id)
  WHERE ts >= '2024-01-01' AND ts < '2024-03-04'
),
series AS (
  SELECT unnest([[c.city, 'users'], [c.city, 'views']]) AS label, bucket_start,
         unnest([count(DISTINCT user_id), count(*) FILTER (action_type = 'view')]) AS value
  FROM (SELECT DISTINCT city FROM actions) c
  CROSS JOIN buckets
  LEFT JOIN actions a ON a.city IS NOT DISTINCT FROM c.city AND date_trunc('hour', ts) = bucket_start
  GROUP BY c.city, bucket_start
),
-- include fences
SELECT label[1] AS city, label[2] AS metric, bucket_start AS hour_start, value, lower, upper,
       if(value > upper, 'high', 'low') AS side
FROM fences
WHERE outside AND q[1] < q[3]

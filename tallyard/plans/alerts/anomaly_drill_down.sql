WITH views AS (
  SELECT f.*, days_on, date_trunc('hour', ts) + to_days(days_on::INT) AS hour_start, if(days_on = 0, 7, -1) AS sevenths
  FROM (SELECT DISTINCT * FROM feed_actions WHERE action_type = 'view') f, range(8) shifts(days_on)
),
unusual AS (
  SELECT hour_start, coalesce(sum(sevenths), 0) / 7 AS total_change
  FROM range(TIMESTAMP '2024-01-08', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR) steps(hour_start)
  LEFT JOIN views USING (hour_start)
  GROUP BY hour_start
  ORDER BY abs(total_change) DESC, hour_start
  LIMIT 10
),
segments AS (
  SELECT hour_start, total_change, dimension, segment, count(*) FILTER (days_on = 0) AS views,
         sum(sevenths) / 7 AS change
  FROM (
    SELECT *, unnest(['post_id', 'os', 'city']) AS dimension, unnest([post_id::TEXT, os, city]) AS segment
    FROM unusual JOIN views USING (hour_start) LEFT JOIN app_users USING (user_id)
  )
  GROUP BY ALL
)
SELECT hour_start, dimension,
       (row_number() OVER (
         PARTITION BY hour_start, dimension ORDER BY if(total_change >= 0, -change, change), segment NULLS LAST
       ))::INT AS position,
       segment, views, change, total_change
FROM segments
QUALIFY position <= 3

-- The hours that hourly_views_forecast predicts, with the simplest forecast to compare it with.
WITH views AS (
  SELECT DISTINCT event_id, os, date_trunc('hour', ts) AS hour FROM feed_actions LEFT JOIN app_users USING (user_id)
  WHERE action_type = 'view'
)
SELECT os, hour_start,
       (SELECT count(*) FROM views v WHERE v.os IS NOT DISTINCT FROM s.os AND hour = hour_start) AS actual,
       (SELECT count(*) FROM views v WHERE v.os IS NOT DISTINCT FROM s.os AND hour = hour_start - INTERVAL 7 DAY)
         AS week_before
FROM (SELECT DISTINCT os FROM views WHERE hour >= '2024-01-01' AND hour < '2024-02-26') s,
     range(TIMESTAMP '2024-02-26', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR) steps(hour_start)

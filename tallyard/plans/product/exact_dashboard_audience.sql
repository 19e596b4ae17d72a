-- The counts that approx_dashboard_audience estimates.
SELECT date_trunc('week', ts)::DATE AS week_start, grouping(city, os, gender, traffic_source)::INT AS rolled_up,
       city, os, gender, traffic_source, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts
FROM feed_actions LEFT JOIN app_users USING (user_id)
WHERE ts >= '2024-01-01' AND ts < '2024-03-04'
GROUP BY week_start, CUBE (city, os, gender, traffic_source)

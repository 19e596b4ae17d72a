WITH
-- include activity
SELECT ts::DATE AS event_date, grouping(os, country, traffic_source)::INT AS rolled_up, os, country, traffic_source,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (log = 'feed') AS feed_users,
       count(DISTINCT user_id) FILTER (log = 'messenger') AS messenger_users,
       count(*) FILTER (action_type = 'view') AS views, count(*) FILTER (action_type = 'like') AS likes,
       likes / nullif(views, 0) AS ctr, count(DISTINCT post_id) FILTER (action_type = 'view') AS posts,
       count(*) FILTER (log = 'messenger') AS messages
FROM activity LEFT JOIN app_users USING (user_id)
WHERE ts >= '2024-01-01' AND ts < '2024-03-04'
GROUP BY event_date, CUBE (os, country, traffic_source)

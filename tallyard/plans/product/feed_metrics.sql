SELECT ts::DATE AS event_date, traffic_source, count(*) AS actions,
       count(*) FILTER (action_type = 'view') AS views, count(*) FILTER (action_type = 'like') AS likes,
       likes / nullif(views, 0) AS ctr, count(DISTINCT post_id) FILTER (action_type = 'view') AS posts_seen,
       count(DISTINCT user_id) AS users, count(user_id) / nullif(users, 0) AS actions_per_user
FROM (SELECT DISTINCT * FROM feed_actions) LEFT JOIN app_users USING (user_id)
GROUP BY event_date, traffic_source

SELECT DISTINCT event_id, f.user_id, post_id, action_type, ts, gender, age, country, os, traffic_source,
       CASE WHEN f.user_id IS NULL THEN 'anonymous' WHEN u.user_id IS NULL THEN 'unknown' ELSE 'known' END
         AS user_status
FROM feed_actions f LEFT JOIN app_users u ON u.user_id = f.user_id

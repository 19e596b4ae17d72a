SELECT 'feed_actions' AS log_name, count(*) AS stored_rows, count(DISTINCT user_id) AS users FROM feed_actions
UNION ALL SELECT 'message_actions', count(*), count(DISTINCT user_id) FROM message_actions
UNION ALL SELECT 'shop_events', count(*), count(DISTINCT user_id) FROM shop_events

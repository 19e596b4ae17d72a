activity AS (
  SELECT 'feed' AS log, event_id AS id, user_id, post_id, action_type, ts, received_at FROM feed_actions
  UNION
  SELECT 'messenger', message_id, user_id, NULL, NULL, ts, received_at FROM message_actions
),

-- include members
activity AS (
  SELECT DISTINCT 'feed' AS log, event_id AS id, user_id, ts, action_type, NULL::DECIMAL(18, 2) AS revenue
  FROM feed_actions
  UNION SELECT 'messenger', message_id, user_id, ts, NULL, NULL FROM message_actions
  UNION SELECT 'shop', order_id, user_id, ts, NULL, revenue FROM purchases WHERE revenue > 0
),
outcomes AS (
  SELECT experiment, m.user_id, arm, control_arm, first_assigned_at,
         count(*) FILTER (action_type = 'view') AS views,
         count(*) FILTER (action_type = 'like') AS likes,
         count(*) FILTER (log = 'messenger') AS messages,
         count(*) FILTER (log = 'shop') AS orders,
         coalesce(sum(revenue), 0) AS revenue,
         count(DISTINCT ts::DATE) AS active_days
  FROM members m LEFT JOIN activity a ON a.user_id = m.user_id AND ts >= first_assigned_at AND ts < ends_at
  GROUP BY ALL
),

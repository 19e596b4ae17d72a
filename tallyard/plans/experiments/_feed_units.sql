-- include members
units AS (
  SELECT experiment, m.user_id, arm, control_arm,
         count(*) FILTER (action_type = 'view') AS views, count(*) FILTER (action_type = 'like') AS likes
  FROM members m
  LEFT JOIN (SELECT DISTINCT * FROM feed_actions) f
    ON f.user_id = m.user_id AND ts >= first_assigned_at AND ts < ends_at
  WHERE surface = 'feed'
  GROUP BY ALL
),

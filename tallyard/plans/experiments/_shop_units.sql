-- include members
member_orders AS (
  SELECT m.*, order_id, ts, revenue
  FROM members m
  LEFT JOIN (SELECT DISTINCT * FROM purchases WHERE revenue > 0) p
    ON p.user_id = m.user_id AND ts >= first_assigned_at AND ts < ends_at
),
units AS (
  SELECT experiment, surface, user_id, arm, control_arm,
         count(order_id) AS orders, coalesce(sum(revenue), 0) AS revenue
  FROM member_orders
  GROUP BY ALL
),

WITH
-- include running_totals
rates AS (
  SELECT *, buyers / nullif(users, 0) AS conversion, revenue / nullif(users, 0) AS revenue_per_user,
         revenue / nullif(orders, 0) AS order_value
  FROM running
)
SELECT a.* EXCLUDE (control_arm), a.conversion / nullif(c.conversion, 0) - 1 AS conversion_lift,
       a.revenue_per_user / nullif(c.revenue_per_user, 0) - 1 AS revenue_lift
FROM rates a
LEFT JOIN rates c ON c.experiment = a.experiment AND c.event_date = a.event_date AND c.arm = a.control_arm

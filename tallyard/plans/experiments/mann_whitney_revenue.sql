WITH
-- include shop_units
observations AS (
  SELECT experiment, 'revenue_per_user' AS label, arm, control_arm, revenue AS value FROM units WHERE surface = 'shop'
  UNION ALL
  SELECT experiment, 'order_value', arm, control_arm, revenue FROM member_orders WHERE surface = 'shop' AND revenue > 0
),
-- include mann_whitney
tested AS (SELECT *, NULL::DOUBLE AS df FROM mann_whitney),
-- include two_sided_p
SELECT experiment, arm, label AS metric, n_control, n_arm, u, u / (n_arm * n_control) AS superiority,
       score AS z, p_value
FROM with_p

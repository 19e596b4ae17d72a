WITH
-- include shop_units
kept AS (
  FROM units
  WHERE experiment = 'shop_layout'
  QUALIFY orders = 0 OR revenue <= round(quantile_cont(revenue::DOUBLE, 0.99) FILTER (orders > 0) OVER (), 6)
),
arms AS (
  SELECT arm, control_arm, count(*) AS n, count(*) FILTER (orders > 0) AS buyers,
         sum(revenue) / nullif(sum(orders), 0) AS order_value
  FROM kept GROUP BY ALL HAVING count(*) >= 2
),
pairs AS (
  SELECT a.arm, a, c, (a.buyers + c.buyers) / (a.n + c.n) AS rate
  FROM arms a JOIN arms c ON c.arm = a.control_arm AND a.arm <> c.arm
),
observations AS (
  SELECT experiment, k.arm, k.control_arm, unnest(['revenue_per_user', 'order_value']) AS label,
         unnest([revenue::DOUBLE, round(revenue - order_value * orders, 10)]) AS value
  FROM kept k JOIN arms ON arms.arm = k.control_arm
),
-- include welch
tested AS (
  SELECT 1 AS family, arm, 'conversion' AS metric, c.n AS n_control, a.n AS n_arm,
         c.buyers / c.n AS value_control, a.buyers / a.n AS value_arm,
         (value_arm - value_control) / nullif(sqrt(rate * (1 - rate) * (1 / a.n + 1 / c.n)), 0) AS score, NULL AS df
  FROM pairs
  UNION ALL
  SELECT 1, arm, label, n_control, n_arm, if(label = 'order_value', c.order_value, mean_control),
         if(label = 'order_value', a.order_value, mean_arm), score, df
  FROM welch JOIN pairs USING (arm)
),
-- include adjusted
SELECT arm, metric, n_control, n_arm, value_control, value_arm, value_arm / nullif(value_control, 0) - 1 AS lift,
       score AS statistic, p_value, p_holm
FROM adjusted

WITH
-- include shop_units
arms AS (
  SELECT experiment, arm, control_arm, count(*) AS n, count(*) FILTER (orders > 0) AS buyers, buyers / n AS rate
  FROM units WHERE surface = 'shop' GROUP BY experiment, arm, control_arm
),
tested AS (
  SELECT a.experiment, a.arm, c.n AS n_control, a.n AS n_arm, c.rate AS rate_control, a.rate AS rate_arm,
         a.rate - c.rate AS difference, (a.buyers + c.buyers) / (a.n + c.n) AS pooled,
         difference / nullif(sqrt(pooled * (1 - pooled) * (1 / a.n + 1 / c.n)), 0) AS score, NULL::DOUBLE AS df,
         1.959964 * sqrt(a.rate * (1 - a.rate) / a.n + c.rate * (1 - c.rate) / c.n) AS margin
  FROM arms a JOIN arms c ON c.experiment = a.experiment AND c.arm = a.control_arm AND a.arm <> c.arm
),
-- include two_sided_p
SELECT experiment, arm, n_control, n_arm, rate_control, rate_arm, difference, score AS z, p_value,
       difference - margin AS ci_low, difference + margin AS ci_high
FROM with_p

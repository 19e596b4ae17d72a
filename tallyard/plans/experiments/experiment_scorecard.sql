WITH
-- include outcomes
observations AS (
  SELECT experiment, arm, control_arm, unnest(['views', 'likes', 'messages', 'orders', 'revenue']) AS label,
         unnest([views, likes, messages, orders, revenue]) AS value
  FROM outcomes
),
-- include welch
tested AS (SELECT *, experiment AS family FROM welch),
-- include adjusted
SELECT experiment, arm, label AS metric, n_control, n_arm, mean_control, mean_arm,
       mean_arm / nullif(mean_control, 0) - 1 AS lift, score AS t, p_value, p_bh AS p_adjusted,
       coalesce(p_bh < 0.05, false) AS significant
FROM adjusted

WITH
-- include feed_units
observations AS (
  SELECT experiment, arm, control_arm, likes / views AS value,
         unnest([['os', os], ['country', country], ['traffic_source', traffic_source]]) AS label
  FROM units LEFT JOIN app_users USING (user_id)
  WHERE views > 0
),
-- include welch
tested AS (SELECT *, experiment AS family FROM welch),
-- include adjusted
SELECT experiment, arm, label[1] AS dimension, label[2] AS segment, n_control, n_arm, mean_control, mean_arm,
       score AS t, p_value, p_bh AS p_adjusted
FROM adjusted

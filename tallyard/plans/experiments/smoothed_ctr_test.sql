WITH
-- include feed_units
observations AS (
  SELECT experiment, 'ctr' AS label, arm, control_arm,
         (likes + 5 * sum(likes) OVER whole / sum(views) OVER whole) / (views + 5) AS value
  FROM units
  WHERE views > 0
  WINDOW whole AS (PARTITION BY experiment)
),
-- include welch
tested AS (FROM welch),
-- include two_sided_p
SELECT experiment, arm, n_control, n_arm, mean_control, mean_arm, score AS t, df, p_value FROM with_p

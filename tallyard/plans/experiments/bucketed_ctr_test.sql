WITH
-- include feed_units
observations AS (
  SELECT experiment, 'ctr' AS label, arm, control_arm, sum(likes) / sum(views) AS value
  FROM units
  GROUP BY experiment, arm, control_arm, ('0x' || md5('bucket:' || user_id)[:8])::BIGINT % 50
  HAVING sum(views) > 0
),
-- include welch
tested AS (FROM welch),
-- include two_sided_p
SELECT experiment, arm, n_control AS buckets_control, n_arm AS buckets_arm, mean_control, mean_arm,
       score AS t, df, p_value
FROM with_p

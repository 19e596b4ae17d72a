WITH
-- include members
observations AS (
  SELECT experiment, user_id, arm, control_arm,
         ((epoch_us(ts) - epoch_us(first_assigned_at)) // 86400000000)::INTEGER AS label,
         count(*) FILTER (action_type = 'like') / count(*) FILTER (action_type = 'view') AS value
  FROM members JOIN (SELECT DISTINCT * FROM feed_actions) USING (user_id)
  WHERE surface = 'feed' AND ts >= first_assigned_at AND ts < ends_at
  GROUP BY ALL
  HAVING count(*) FILTER (action_type = 'view') > 0
),
-- include welch
tested AS (FROM welch),
-- include two_sided_p
SELECT experiment, arm, label AS exposure_day, n_control, n_arm, mean_control, mean_arm,
       mean_arm - mean_control AS difference, std_error, mean_arm / nullif(mean_control, 0) - 1 AS lift, p_value
FROM with_p

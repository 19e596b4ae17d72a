WITH
-- include members
units AS (
  SELECT experiment, m.user_id, arm, control_arm,
         count(*) FILTER (ts >= first_assigned_at AND ts < ends_at) AS y,
         count(*) FILTER (ts >= starts_at - INTERVAL 7 DAY AND ts < starts_at) AS x
  FROM members m LEFT JOIN (SELECT DISTINCT * FROM feed_actions WHERE action_type = 'like') USING (user_id)
  WHERE surface = 'feed'
  GROUP BY ALL
),
slopes AS (
  SELECT experiment, coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta FROM units GROUP BY ALL
),
observations AS (
  SELECT experiment, arm, control_arm, unnest(['raw', 'adjusted']) AS label,
         unnest([y, round(y - theta * x, 12)]) AS value
  FROM units JOIN slopes USING (experiment)
),
-- include welch
tested AS (FROM welch),
-- include two_sided_p
SELECT experiment, arm, a.n_control, a.n_arm, theta,
       r.mean_arm - r.mean_control AS raw_difference, r.std_error AS raw_error,
       a.mean_arm - a.mean_control AS adjusted_difference, a.std_error AS adjusted_error, a.p_value
FROM with_p r JOIN with_p a USING (experiment, arm) JOIN slopes USING (experiment)
WHERE r.label = 'raw' AND a.label = 'adjusted'

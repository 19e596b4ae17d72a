WITH members AS (
  SELECT experiment, user_id, ends_at, control_arm, min(arm) AS own_arm, min(group_id) AS own_group,
         min(assigned_at) AS since
  FROM group_assignments JOIN group_experiments USING (experiment)
  GROUP BY experiment, user_id, starts_at, ends_at, control_arm
  HAVING count(DISTINCT arm) = 1 AND count(DISTINCT group_id) = 1 AND since >= starts_at AND since < ends_at
),
whole_groups AS (
  SELECT experiment, control_arm, min(own_arm) AS arm, count(DISTINCT m.user_id) AS size,
         count(DISTINCT message_id) AS sent
  FROM members m
  LEFT JOIN message_actions a ON a.user_id = m.user_id AND ts >= since AND ts < ends_at
  GROUP BY experiment, control_arm, own_group
  HAVING count(DISTINCT own_arm) = 1
),
residuals AS (
  SELECT *, (sent * sum(size) OVER side - size * sum(sent) OVER side) / sum(size) OVER side AS residual
  FROM whole_groups
  WINDOW side AS (PARTITION BY experiment, arm)
),
arms AS (
  SELECT experiment, control_arm, arm, sum(size)::BIGINT AS n, count(*) AS g, sum(sent) / sum(size) AS mean,
         g / (g - 1) * sum(residual ** 2) / n ** 2 AS v
  FROM residuals
  GROUP BY experiment, control_arm, arm
  HAVING g >= 2
),
tested AS (
  SELECT a.experiment, a.arm, c.n AS n_control, a.n AS n_arm, c.g AS groups_control, a.g AS groups_arm,
         c.mean AS mean_control, a.mean AS mean_arm, a.mean - c.mean AS difference, sqrt(a.v + c.v) AS std_error,
         difference / nullif(std_error, 0) AS score,
         (a.v + c.v) ** 2 / nullif(a.v ** 2 / (a.g - 1) + c.v ** 2 / (c.g - 1), 0) AS df
  FROM arms a JOIN arms c ON c.experiment = a.experiment AND c.arm = a.control_arm
  WHERE a.arm <> a.control_arm
),
-- include two_sided_p
SELECT * EXCLUDE (score, df, p_value), score AS t, p_value FROM with_p

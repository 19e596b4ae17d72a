-- The rank test of each arm against control, from observations(experiment, label, arm, control_arm, value).
pooled AS (
  SELECT experiment, label, r.arm, o.arm = r.arm AS in_arm,
         count(*) OVER (PARTITION BY experiment, label, r.arm, value) AS ties,
         rank() OVER (PARTITION BY experiment, label, r.arm ORDER BY value) + (ties - 1) / 2 AS mid_rank
  FROM (SELECT DISTINCT experiment, label, arm FROM observations WHERE arm <> control_arm) r
  JOIN observations o USING (experiment, label)
  WHERE o.arm IN (r.arm, control_arm)
),
rank_sums AS (
  SELECT experiment, label, arm, count(*) FILTER (NOT in_arm) AS n_control, count(*) FILTER (in_arm) AS n_arm,
         sum(mid_rank) FILTER (in_arm) - n_arm * (n_arm + 1) / 2 AS u,
         count(*) + 1 - sum(ties * ties - 1) / (count(*) * (count(*) - 1)) AS untied
  FROM pooled
  GROUP BY experiment, label, arm
  HAVING n_control > 0
),
mann_whitney AS (
  SELECT *, u - n_arm * n_control / 2 AS excess,
         (excess - sign(excess) / 2) / nullif(sqrt(n_arm * n_control / 12 * untied), 0) AS score
  FROM rank_sums
),

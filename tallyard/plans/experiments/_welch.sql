-- Welch's test of each arm against control, from observations(experiment, label, arm, control_arm, value).
samples AS (
  SELECT experiment, label, arm, control_arm, count(*) AS n, avg(value) AS mean,
         if(min(value) = max(value), 0, var_samp(value)) / count(*) AS part
  FROM observations
  GROUP BY ALL
  HAVING count(*) >= 2
),
welch AS (
  SELECT a.experiment, a.label, a.arm, c.n AS n_control, a.n AS n_arm, c.mean AS mean_control, a.mean AS mean_arm,
         sqrt(a.part + c.part) AS std_error,
         (a.mean - c.mean) / nullif(sqrt(a.part + c.part), 0) AS score,
         (a.part + c.part) ** 2 / nullif(a.part ** 2 / (a.n - 1) + c.part ** 2 / (c.n - 1), 0) AS df
  FROM samples a
  JOIN samples c ON c.experiment = a.experiment AND c.label IS NOT DISTINCT FROM a.label AND c.arm = a.control_arm
  WHERE a.arm <> a.control_arm
),

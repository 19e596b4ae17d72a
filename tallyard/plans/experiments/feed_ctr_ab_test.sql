WITH
-- include feed_units
rates AS (
  SELECT experiment, arm, arm = control_arm AS is_control, sum(likes) / sum(views) AS ctr
  FROM units WHERE views > 0 GROUP BY ALL
),
observations AS (
  SELECT experiment, u.arm, control_arm, unnest(['welch', 'linearized']) AS label,
         unnest([likes / views, round(likes - ctr * views, 12)]) AS value
  FROM units u JOIN rates USING (experiment)
  WHERE views > 0 AND is_control
),
-- include welch
-- include mann_whitney
tested AS (
  SELECT experiment AS family, arm, label AS test, n_control, n_arm, score AS statistic, score, df FROM welch
  UNION ALL
  SELECT experiment, arm, 'mann_whitney', n_control, n_arm, if(score IS NULL, NULL, u), score, NULL
  FROM mann_whitney WHERE label = 'welch' AND least(n_control, n_arm) >= 2
),
-- include adjusted
SELECT family AS experiment, t.arm, test, n_control, n_arm, c.ctr AS ctr_control, a.ctr AS ctr_arm,
       statistic, p_value, p_holm, coalesce(p_holm < 0.05, false) AS significant
FROM adjusted t
JOIN rates c ON c.experiment = family AND c.is_control
JOIN rates a ON a.experiment = family AND a.arm = t.arm

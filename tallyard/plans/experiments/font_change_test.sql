WITH
-- include members
counted AS (
  SELECT DISTINCT user_id, event_name, ts FROM shop_events JOIN members USING (user_id)
  WHERE experiment = 'font' AND ts >= first_assigned_at AND ts < ends_at AND event_name IS NOT NULL
),
per_user AS (
  SELECT arm, user_id, event_name, count(ts) AS events
  FROM members CROSS JOIN (SELECT DISTINCT event_name FROM counted) LEFT JOIN counted USING (user_id, event_name)
  WHERE experiment = 'font'
  GROUP BY ALL
),
arms AS (
  SELECT arm, event_name, count(*) AS n, count(*) FILTER (events > 0) AS hits, avg(events) AS mean,
         var_samp(events) / count(*) AS part
  FROM per_user GROUP BY ALL
),
pairs AS (
  SELECT a, b, if(least(a.n, b.n) >= 2, (a.hits + b.hits) / (a.n + b.n), NULL) AS pooled
  FROM arms a JOIN arms b ON a.event_name = b.event_name AND a.arm < b.arm
),
tested AS (
  SELECT 1 AS family, a, b, 'share' AS measure, a.hits / a.n AS value_a, b.hits / b.n AS value_b,
         (value_b - value_a) / nullif(sqrt(pooled * (1 - pooled) * (1 / a.n + 1 / b.n)), 0) AS score, NULL AS df
  FROM pairs
  UNION ALL
  SELECT 1, a, b, 'per_user', a.mean, b.mean, (b.mean - a.mean) / nullif(sqrt(a.part + b.part), 0),
         (a.part + b.part) ** 2 / nullif(a.part ** 2 / (a.n - 1) + b.part ** 2 / (b.n - 1), 0)
  FROM pairs
),
-- include adjusted
SELECT a.arm AS arm_a, b.arm AS arm_b, a.event_name AS event_name, measure, a.n AS n_a, b.n AS n_b, value_a, value_b,
       score AS statistic, p_value, p_holm, coalesce(p_holm < 0.05, false) AS significant
FROM adjusted

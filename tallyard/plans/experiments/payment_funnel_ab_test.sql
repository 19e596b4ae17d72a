WITH
-- include members
clean AS (
  FROM members m
  WHERE experiment = 'payment_funnel' AND NOT EXISTS (
    FROM enrolled o
    WHERE o.user_id = m.user_id AND o.experiment <> m.experiment AND o.surface = m.surface
      AND o.starts_at < m.ends_at AND m.starts_at < o.ends_at
  )
),
counted AS (
  SELECT user_id, event_name, ts FROM shop_events JOIN clean USING (user_id)
  WHERE ts >= first_assigned_at AND ts < ends_at
),
step_1 AS (SELECT user_id, min(ts) AS at_1 FROM counted WHERE event_name = 'product_page' GROUP BY ALL),
step_2 AS (
  SELECT user_id, min(ts) AS at_2 FROM counted JOIN step_1 USING (user_id)
  WHERE event_name = 'cart' AND ts > at_1 AND ts < at_1 + INTERVAL 24 HOUR GROUP BY ALL
),
step_3 AS (
  SELECT user_id, min(ts) AS at_3 FROM counted JOIN step_1 USING (user_id) JOIN step_2 USING (user_id)
  WHERE event_name = 'payment' AND ts > at_2 AND ts < at_1 + INTERVAL 24 HOUR GROUP BY ALL
),
arms AS (
  SELECT arm, control_arm, count(*) AS n, unnest([1, 2, 3]) AS step,
         unnest([count(at_1), count(at_2), count(at_3)]) AS reached
  FROM clean LEFT JOIN step_1 USING (user_id) LEFT JOIN step_2 USING (user_id) LEFT JOIN step_3 USING (user_id)
  GROUP BY arm, control_arm
),
tested AS (
  SELECT 1 AS family, a.arm, a.step, c.n AS n_control, a.n AS n_arm,
         c.reached AS reached_control, a.reached AS reached_arm,
         a.reached / a.n - c.reached / c.n AS difference, (a.reached + c.reached) / (a.n + c.n) AS pooled,
         difference / nullif(sqrt(pooled * (1 - pooled) * (1 / a.n + 1 / c.n)), 0) AS score, NULL::DOUBLE AS df
  FROM arms a JOIN arms c ON c.step = a.step AND c.arm = a.control_arm AND a.arm <> c.arm
),
-- include adjusted
SELECT arm, step, n_control, n_arm, reached_control, reached_arm, difference, score AS z, p_value, p_holm,
       (SELECT count(*) FROM enrolled WHERE experiment = 'payment_funnel') - (SELECT count(*) FROM clean)
         AS excluded_users
FROM adjusted

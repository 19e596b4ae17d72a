WITH
-- include step_times
durations AS (
  SELECT unnest([2, 3, 4]) AS step,
         (epoch_us(unnest([at_2, at_3, at_4])) - epoch_us(unnest([at_1, at_2, at_3]))) / 1e6 AS duration
  FROM step_4
),
SELECT step, from_event, to_event, count(duration) AS users, quantile_cont(duration, 0.25) AS q1_s,
       quantile_cont(duration, 0.5) AS median_s, quantile_cont(duration, 0.75) AS q3_s
FROM (VALUES (2, 'main_screen', 'product_page'), (3, 'product_page', 'cart'), (4, 'cart', 'payment'))
  steps(step, from_event, to_event)
LEFT JOIN durations USING (step)
GROUP BY ALL

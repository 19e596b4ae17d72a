WITH
-- include step_times
reached AS (
  SELECT 'ordered' AS mode, os, [count(*), count(at_2), count(at_3), count(at_4)] AS counts
  FROM step_4 LEFT JOIN app_users USING (user_id) GROUP BY os
  UNION ALL
  SELECT 'unordered', os, [count(*), count(pages), count(len(pages) + len(carts)),
                           count(len(pages) + len(carts) + len(payments))]
  FROM times LEFT JOIN app_users USING (user_id) GROUP BY os
)
SELECT mode, os, step, ['main_screen', 'product_page', 'cart', 'payment'][step] AS event_name, counts[step] AS users,
       counts[step] / nullif(counts[step - 1], 0) AS step_rate, counts[step] / counts[1] AS overall_rate
FROM reached, unnest([1, 2, 3, 4]) steps(step)

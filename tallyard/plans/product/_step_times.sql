entries AS (
  SELECT user_id, min(ts) AS at_1 FROM shop_events WHERE event_name = 'main_screen' GROUP BY ALL
),
times AS (
  SELECT user_id, at_1, list(ts) FILTER (event_name = 'product_page') AS pages,
         list(ts) FILTER (event_name = 'cart') AS carts, list(ts) FILTER (event_name = 'payment') AS payments
  FROM shop_events JOIN entries USING (user_id)
  WHERE ts >= at_1 AND ts < at_1 + INTERVAL 24 HOUR
  GROUP BY ALL
),
step_2 AS (SELECT *, list_min(list_filter(pages, lambda t: t > at_1)) AS at_2 FROM times),
step_3 AS (SELECT *, list_min(list_filter(carts, lambda t: t > at_2)) AS at_3 FROM step_2),
step_4 AS (SELECT *, list_min(list_filter(payments, lambda t: t > at_3)) AS at_4 FROM step_3),

WITH bought AS (SELECT DISTINCT * FROM purchases),
paid AS (
  SELECT user_id, ts, min(event_id) AS event_id
  FROM shop_events
  WHERE event_name = 'payment'
  GROUP BY user_id, ts, CASE WHEN user_id IS NULL THEN event_id END
),
pairs AS (
  SELECT order_id, event_id, abs(epoch_us(b.ts) - epoch_us(p.ts)) AS distance
  FROM bought b JOIN paid p USING (user_id)
  WHERE distance <= 60000000
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY distance, event_id) = 1
      AND row_number() OVER (PARTITION BY event_id ORDER BY distance, order_id) = 1
)
SELECT b.order_id, p.event_id,
       CASE WHEN b.order_id IS NULL THEN 'payment_only' WHEN p.event_id IS NULL THEN 'order_only' ELSE 'paired' END
         AS status,
       coalesce(b.user_id, p.user_id) AS user_id, b.ts AS order_ts, p.ts AS payment_ts, revenue
FROM bought b
LEFT JOIN pairs ON pairs.order_id = b.order_id
FULL JOIN paid p ON p.event_id = pairs.event_id

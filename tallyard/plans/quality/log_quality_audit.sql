WITH delivered AS (
  SELECT 'feed_actions' AS log_name, event_id, user_id, ts, received_at, count(*) AS copies
  FROM feed_actions GROUP BY ALL
  UNION ALL
  SELECT 'message_actions', message_id, user_id, ts, received_at, count(*) FROM message_actions GROUP BY ALL
)
SELECT log_name, received_at::DATE AS received_date, sum(copies)::BIGINT AS stored_rows, count(*) AS events,
       count(*) FILTER (d.user_id IS NULL) AS anonymous, count(d.user_id) - count(u.user_id) AS unknown_user,
       count(*) FILTER (ts < signed_up_at) AS before_signup, count(*) FILTER (ts > received_at) AS clock_ahead,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late,
       median((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS median_delay_s
FROM delivered d LEFT JOIN app_users u ON u.user_id = d.user_id
GROUP BY ALL

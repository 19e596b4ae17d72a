WITH
-- include hours
-- include key_metrics
SELECT h.metric, h.bucket_start AS hour_start, h.value::BIGINT AS value, d.value::BIGINT AS day_before,
       w.value::BIGINT AS week_before, h.value / d.value - 1 AS day_change, h.value / w.value - 1 AS week_change,
       if(day_change > 0, 'high', 'low') AS side
FROM key_metrics h
JOIN key_metrics d ON d.metric = h.metric AND d.bucket_start = h.bucket_start - INTERVAL 24 HOUR AND d.value > 0
JOIN key_metrics w ON w.metric = h.metric AND w.bucket_start = h.bucket_start - INTERVAL 168 HOUR AND w.value > 0
WHERE h.metric IN ('feed_users', 'views', 'likes', 'messages')
  AND (least(day_change, week_change) > 0.5 OR greatest(day_change, week_change) < -0.5)

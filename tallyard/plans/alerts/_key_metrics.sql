-- include activity
-- The key metrics of each row of buckets(bucket_start, width).
key_metrics AS (
  SELECT bucket_start, unnest(['feed_users', 'messenger_users', 'views', 'likes', 'ctr', 'messages']) AS metric,
         unnest([
           count(DISTINCT user_id) FILTER (log = 'feed'), count(DISTINCT user_id) FILTER (log = 'messenger'),
           count(*) FILTER (action_type = 'view'), count(*) FILTER (action_type = 'like'),
           count(*) FILTER (action_type = 'like') / nullif(count(*) FILTER (action_type = 'view'), 0),
           count(*) FILTER (log = 'messenger')
         ]) AS value
  FROM buckets LEFT JOIN activity ON ts >= bucket_start AND ts < bucket_start + width
  GROUP BY bucket_start
),

WITH user_days AS (SELECT DISTINCT user_id, ts::DATE AS day FROM feed_actions WHERE user_id IS NOT NULL),
worst AS (
  SELECT drop_date
  FROM (SELECT DATE '2024-01-08' + i::INT AS drop_date FROM range(56) steps(i))
  LEFT JOIN user_days ON day BETWEEN drop_date - 7 AND drop_date
  GROUP BY drop_date
  ORDER BY count(*) FILTER (day < drop_date) - 7 * count(*) FILTER (day = drop_date) DESC, drop_date
  LIMIT 1
),
around AS (
  SELECT drop_date, day, unnest(['country', 'city', 'os', 'gender', 'traffic_source']) AS dimension,
         unnest([country, city, os, gender, traffic_source]) AS segment
  FROM worst JOIN user_days ON day BETWEEN drop_date - 7 AND drop_date LEFT JOIN app_users USING (user_id)
)
SELECT drop_date, dimension, segment, count(*) FILTER (day < drop_date) / 7 AS baseline,
       count(*) FILTER (day = drop_date) AS active_users, baseline - active_users AS lost,
       lost / nullif(baseline, 0) AS lost_share,
       (rank() OVER (PARTITION BY dimension ORDER BY round(7 * lost) DESC))::INT AS loss_rank
FROM around
GROUP BY drop_date, dimension, segment

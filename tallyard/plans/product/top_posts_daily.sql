WITH posts AS (
  SELECT ts::DATE AS event_date, post_id,
         count(*) FILTER (action_type = 'view') AS views, count(*) FILTER (action_type = 'like') AS likes,
         count(DISTINCT user_id) FILTER (action_type = 'view') AS reach
  FROM (SELECT DISTINCT * FROM feed_actions WHERE post_id IS NOT NULL)
  GROUP BY ALL
)
SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY views DESC, post_id))::INT AS position,
       post_id, views, likes, reach, likes / views AS ctr
FROM posts
WHERE views > 0
QUALIFY position <= 10

WITH actions AS (
  SELECT user_id, event_name, ts, min(event_id) AS event_id
  FROM shop_events WHERE user_id IS NOT NULL AND event_name IS NOT NULL GROUP BY ALL
),
neighbours AS (
  SELECT event_name,
         if(ts <= lag(ts) OVER timeline + INTERVAL 30 MINUTE, lag(event_name) OVER timeline, NULL) AS came_from,
         if(lead(ts) OVER timeline <= ts + INTERVAL 30 MINUTE, lead(event_name) OVER timeline, NULL) AS went_to
  FROM actions
  WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, event_id)
),
steps AS (
  SELECT event_name AS source, went_to AS destination FROM neighbours
  UNION ALL
  SELECT NULL, event_name FROM neighbours WHERE came_from IS NULL
)
SELECT source, destination, count(*) AS moves, moves / sum(moves) OVER (PARTITION BY source) AS share
FROM steps
GROUP BY source, destination

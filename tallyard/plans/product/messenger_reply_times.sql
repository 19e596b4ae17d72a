WITH sent AS (
  SELECT DISTINCT [least(user_id, receiver_id), greatest(user_id, receiver_id)] AS pair, user_id, ts, message_id
  FROM message_actions
  WHERE user_id <> receiver_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY ts, message_id) AS place,
         row_number() OVER (PARTITION BY pair, user_id ORDER BY ts, message_id) AS own_place
  FROM sent
),
runs AS (
  SELECT max(ts) AS last_ts, count(*) AS length,
         (epoch_us(lead(min(ts)) OVER (PARTITION BY pair ORDER BY min(place))) - epoch_us(max(ts))) / 1e6 AS gap
  FROM numbered
  GROUP BY pair, user_id, place - own_place
),
waits AS (SELECT *, CASE WHEN gap <= 86400 THEN gap END AS wait FROM runs)
SELECT last_ts::DATE AS event_date, count(*) AS turns, sum(length)::BIGINT AS messages, count(wait) AS answered,
       count(wait) / count(*) AS reply_rate, quantile_cont(wait, 0.5) AS median_reply_s,
       quantile_cont(wait, 0.9) AS p90_reply_s
FROM waits
GROUP BY ALL

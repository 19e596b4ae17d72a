delivered AS (SELECT DISTINCT * FROM message_actions WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL),
roles AS (
  SELECT user_id, ts, action_type, NULL::BIGINT AS wrote_to, NULL::BIGINT AS heard_from
  FROM (SELECT DISTINCT * FROM feed_actions WHERE user_id IS NOT NULL)
  UNION ALL SELECT user_id, ts, NULL, receiver_id, NULL FROM delivered
  UNION ALL SELECT receiver_id, ts, NULL, NULL, user_id FROM delivered
),
user_days AS (
  SELECT user_id, ts::DATE AS event_date,
         count(*) FILTER (action_type = 'view') AS views, count(*) FILTER (action_type = 'like') AS likes,
         count(wrote_to) AS messages_sent, count(heard_from) AS messages_received,
         count(DISTINCT wrote_to) AS users_sent, count(DISTINCT heard_from) AS users_received,
         count(DISTINCT coalesce(wrote_to, heard_from)) AS contacts
  FROM roles
  GROUP BY ALL
),

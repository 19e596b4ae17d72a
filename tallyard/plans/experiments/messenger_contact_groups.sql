WITH RECURSIVE contacts AS (
  SELECT user_id, receiver_id FROM message_actions WHERE user_id <> receiver_id
  INTERSECT
  SELECT receiver_id, user_id FROM message_actions
),
people AS (
  SELECT user_id FROM message_actions UNION SELECT receiver_id FROM message_actions
),
reachable AS (
  SELECT user_id, user_id AS origin FROM people WHERE user_id IS NOT NULL
  UNION
  SELECT receiver_id, origin FROM reachable JOIN contacts USING (user_id) WHERE origin < receiver_id
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM contacts c WHERE c.user_id = r.user_id) AS contacts
FROM reachable r
GROUP BY user_id

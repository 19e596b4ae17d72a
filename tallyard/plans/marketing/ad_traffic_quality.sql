WITH
-- include first_visits
users AS (
  SELECT user_id, f.channel, count(DISTINCT visit_id) AS visits, (max(ts)::DATE > acquired_on)::INT AS returned
  FROM first_visits f JOIN visits USING (user_id)
  WHERE acquired_on <= '2024-02-19' AND ts::DATE - acquired_on <= 13
  GROUP BY user_id, f.channel, acquired_on
)
SELECT channel, count(*) AS users, sum(returned)::BIGINT AS returned_users, avg(returned) AS return_rate,
       avg(visits) AS visits_per_user,
       (SELECT avg(o.returned) FROM users o WHERE o.channel IS DISTINCT FROM u.channel) AS other_return_rate,
       (SELECT avg(o.visits) FROM users o WHERE o.channel IS DISTINCT FROM u.channel) AS other_visits_per_user
FROM users u
GROUP BY channel

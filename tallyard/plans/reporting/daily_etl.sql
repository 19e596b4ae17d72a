WITH
-- include user_days
split AS (
  SELECT user_days.*, unnest(['os', 'gender', 'age']) AS dimension, unnest([os, gender, age::TEXT]) AS dimension_value
  FROM user_days LEFT JOIN app_users USING (user_id)
  WHERE event_date = '2024-02-29'
)
SELECT event_date, dimension, dimension_value, count(*) AS users, sum(COLUMNS('views|likes|messages_|users_'))::BIGINT
FROM split
GROUP BY ALL

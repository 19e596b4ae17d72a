-- The counts that approx_rolling_audience estimates.
WITH
-- include activity
user_days AS (
  SELECT DISTINCT user_id, country, ts::DATE AS day FROM activity LEFT JOIN app_users USING (user_id)
  WHERE user_id IS NOT NULL AND ts >= '2024-01-01' AND ts < '2024-03-04'
)
SELECT event_date, country,
       count(DISTINCT user_id) FILTER (day = event_date) AS dau,
       count(DISTINCT user_id) FILTER (event_date - day BETWEEN 0 AND 6) AS wau,
       count(DISTINCT user_id) FILTER (event_date - day BETWEEN 0 AND 29) AS mau
FROM user_days, (SELECT DATE '2024-01-01' + i::INT AS event_date FROM range(63) steps(i))
GROUP BY ALL

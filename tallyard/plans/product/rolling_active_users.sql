WITH
-- include activity
days AS (SELECT DATE '2024-01-01' + i::INT AS event_date FROM range(63) steps(i))
SELECT event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS dau,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM days
LEFT JOIN (SELECT DISTINCT user_id, ts::DATE AS day FROM activity) ON day <= event_date AND day > event_date - 30
GROUP BY event_date

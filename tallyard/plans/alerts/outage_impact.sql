WITH dates AS (SELECT DATE '2024-01-31' + day::INT AS event_date, day < 14 AS is_base FROM range(21) AS days(day)),
amounts AS (
    SELECT DISTINCT user_id, ts::DATE AS event_date, 'users' AS metric, 1::DECIMAL(18, 2) AS amount FROM feed_actions
    UNION ALL SELECT user_id, ts::DATE, 'views', 1 FROM (SELECT DISTINCT * FROM feed_actions) WHERE action_type = 'view'
    UNION ALL SELECT user_id, ts::DATE, 'messages', 1 FROM (SELECT DISTINCT * FROM message_actions)
    UNION ALL SELECT user_id, ts::DATE, 'revenue', revenue FROM (SELECT DISTINCT * FROM purchases) WHERE revenue > 0),
daily AS (
    SELECT city, metric, event_date, is_base, coalesce(sum(amount), 0)::DOUBLE AS actual
    FROM (SELECT DISTINCT city FROM app_users WHERE city IS NOT NULL)
    CROSS JOIN (VALUES ('users'), ('views'), ('messages'), ('revenue')) AS metrics(metric)
    CROSS JOIN dates
    LEFT JOIN (FROM amounts JOIN app_users USING (user_id)) USING (city, metric, event_date)
    GROUP BY ALL),
hit AS (
    SELECT city FROM daily WHERE metric = 'users' GROUP BY city
    HAVING avg(actual) FILTER (is_base) >= 1 AND sum(actual) FILTER (event_date = '2024-02-14') = 0),
controls AS (
    SELECT metric, event_date, coalesce(sum(actual) FILTER (city NOT IN (FROM hit)), 0) AS total
    FROM daily GROUP BY ALL),
scaled AS (
    SELECT *, total * sum(actual) FILTER (is_base) OVER own
        / nullif(sum(total) FILTER (is_base) OVER own, 0) AS expected
    FROM daily JOIN hit USING (city) JOIN controls USING (metric, event_date)
    WINDOW own AS (PARTITION BY city, metric))
SELECT city, metric, event_date, actual, expected, expected - actual AS lost,
    sum(lost) FILTER (NOT is_base) OVER (PARTITION BY city, metric ORDER BY event_date) AS cumulative_lost,
    sqrt(avg(lost * lost) FILTER (is_base) OVER (PARTITION BY city, metric)) AS noise
FROM scaled
QUALIFY NOT is_base

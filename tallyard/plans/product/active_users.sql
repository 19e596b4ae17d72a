WITH
-- include activity
SELECT product, grain, date_trunc(grain, ts)::DATE AS period_start, count(DISTINCT user_id) AS users
FROM activity, unnest([log, 'app']) products(product), unnest(['day', 'week', 'month']) grains(grain)
WHERE user_id IS NOT NULL
GROUP BY ALL

WITH events AS (
    SELECT user_id, event_name, ts::DATE AS event_date, try(json_extract_string(props, '$.build')) AS named,
        CASE WHEN regexp_full_match(named, '[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}') THEN named END AS build
    FROM shop_events WHERE user_id IS NOT NULL),
dates AS (SELECT event_date, count(DISTINCT user_id) AS everyone FROM events GROUP BY ALL),
builds AS (
    SELECT event_date, build, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (event_name = 'crash') AS crashed_users
    FROM events GROUP BY ALL),
paired AS (
    SELECT *, lag(build) OVER rollout AS previous_build, lag(users) OVER rollout AS n,
        lag(crashed_users) OVER rollout AS hits, (crashed_users + hits) / (users + n) AS pooled
    FROM builds
    WINDOW rollout AS (PARTITION BY event_date, build IS NULL ORDER BY string_split(build, '.')::INT[], build))
SELECT event_date, build, users, crashed_users, crashed_users / users AS crash_rate, users / everyone AS adoption,
    previous_build, (crash_rate - hits / n) / nullif(sqrt(pooled * (1 - pooled) * (1 / users + 1 / n)), 0) AS z,
    coalesce(z > 1.959964, false) AS worse
FROM paired JOIN dates USING (event_date)

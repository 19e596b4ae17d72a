WITH users AS (
    SELECT user_id, os, traffic_source, date_trunc('week', signed_up_at) AS week,
        (SELECT count(DISTINCT event_id) FROM feed_actions AS f
            WHERE f.user_id = u.user_id AND action_type = 'view'
                AND ts::DATE - signed_up_at::DATE BETWEEN 0 AND 6) AS seen,
        EXISTS (FROM message_actions AS m
            WHERE m.user_id = u.user_id AND ts::DATE - signed_up_at::DATE BETWEEN 0 AND 6) AS adopted,
        EXISTS (FROM feed_actions AS f
            WHERE f.user_id = u.user_id AND ts::DATE - signed_up_at::DATE BETWEEN 14 AND 27)::INT AS retained
    FROM app_users AS u WHERE signed_up_at >= '2024-01-01' AND signed_up_at < '2024-02-06'),
units AS (FROM users WHERE seen > 0),
pairs AS (
    SELECT a.user_id, c.retained
    FROM units AS a JOIN units AS c ON a.adopted AND NOT c.adopted AND a.week = c.week
        AND a.os IS NOT DISTINCT FROM c.os AND a.traffic_source IS NOT DISTINCT FROM c.traffic_source
    QUALIFY rank() OVER (PARTITION BY a.user_id ORDER BY abs(a.seen - c.seen)) = 1),
matches AS (SELECT user_id, avg(retained) AS share FROM pairs GROUP BY user_id)
SELECT traffic_source, count(*) FILTER (adopted) AS adopters, count(*) FILTER (NOT adopted) AS controls,
    count(share) AS matched, avg(retained) FILTER (adopted) - avg(retained) FILTER (NOT adopted) AS raw_difference,
    avg(retained) FILTER (share IS NOT NULL) AS adopter_retention, avg(share) AS match_retention,
    adopter_retention - match_retention AS effect
FROM units LEFT JOIN matches USING (user_id)
GROUP BY traffic_source HAVING adopters > 0

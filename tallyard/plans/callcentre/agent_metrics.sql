WITH
-- include calls
SELECT centre_id, agent_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS calls,
       count(*) FILTER (direction = 'in') AS inbound, count(*) FILTER (direction = 'out') AS outbound,
       avg(missed) AS missed_share, avg(wait) AS mean_wait,
       coalesce(sum(talk_s) FILTER (talk_s > 0 AND NOT is_missed), 0)::BIGINT AS talk_seconds,
       count(DISTINCT ts::DATE) AS active_days, outbound / active_days AS outbound_per_day
FROM calls
GROUP BY centre_id, agent_id, week_start

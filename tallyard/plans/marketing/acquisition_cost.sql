WITH
-- include first_visits
won AS (SELECT cohort_week AS week, channel, count(*) AS users FROM first_visits GROUP BY ALL),
spent AS (
  SELECT date_trunc('week', spend_date)::DATE AS week, channel, sum(spend) AS amount
  FROM (SELECT DISTINCT * FROM ad_costs) GROUP BY ALL
)
SELECT coalesce(w.week, s.week) AS week_start, coalesce(w.channel, s.channel) AS channel,
       coalesce(users, 0) AS new_users, coalesce(amount, 0) AS spend,
       spend / nullif(sum(amount) OVER (PARTITION BY week_start), 0) AS spend_share, spend / users AS cac
FROM won w FULL JOIN spent s ON w.week = s.week AND w.channel IS NOT DISTINCT FROM s.channel

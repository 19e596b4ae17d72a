WITH
-- include first_visits
timed AS (
  SELECT DISTINCT visit_id, user_id, ts, if(ended_at >= ts, (epoch_us(ended_at) - epoch_us(ts)) / 1e6, NULL) AS length_s
  FROM visits
)
SELECT date_trunc('week', ts)::DATE AS week_start, channel, count(DISTINCT user_id) AS users, count(*) AS visits,
       count(*) / users AS visits_per_user, count(length_s) AS timed_visits, avg(length_s) AS mean_length_s,
       median(length_s) AS median_length_s
FROM timed JOIN first_visits USING (user_id)
GROUP BY week_start, channel

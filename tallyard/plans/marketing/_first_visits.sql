first_visits AS (
  SELECT user_id, visit_id AS first_visit_id, ts AS first_ts, ts::DATE AS acquired_on,
         date_trunc('week', ts)::DATE AS cohort_week, channel, device
  FROM visits
  WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, visit_id) = 1
),

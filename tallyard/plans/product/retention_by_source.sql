WITH users AS (
  SELECT user_id, traffic_source, min(ts)::DATE AS cohort_date, list(DISTINCT ts::DATE) AS active
  FROM feed_actions LEFT JOIN app_users USING (user_id)
  WHERE user_id IS NOT NULL AND ts >= '2024-01-01' AND ts < '2024-03-04'
  GROUP BY ALL
),
cohorts AS (
  SELECT cohort_date, traffic_source, age_days, count(*) AS cohort_size,
         count(*) FILTER (cohort_date + age_days IN active) AS active_users
  FROM users, (SELECT i::INT AS age_days FROM range(28) steps(i))
  WHERE cohort_date + age_days < '2024-03-04'
  GROUP BY ALL
)
SELECT *, active_users / cohort_size AS retention,
       sum(active_users) FILTER (cohort_date + 27 < '2024-03-04') OVER same_age
         / sum(cohort_size) FILTER (cohort_date + 27 < '2024-03-04') OVER same_age AS pooled_retention
FROM cohorts
WINDOW same_age AS (PARTITION BY traffic_source, age_days)

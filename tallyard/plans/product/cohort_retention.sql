WITH
-- include first_visits
users AS (
  SELECT user_id, cohort_week, f.device, list((date_trunc('week', ts)::DATE - cohort_week) // 7) AS ages
  FROM first_visits f JOIN visits USING (user_id)
  WHERE ts < '2024-03-04'
  GROUP BY ALL
)
SELECT cohort_week, device, count(*) AS cohort_size,
       avg((1 IN ages)::INT) FILTER (cohort_week + 7 < '2024-03-04') AS week_1,
       avg((2 IN ages)::INT) FILTER (cohort_week + 14 < '2024-03-04') AS week_2,
       avg((3 IN ages)::INT) FILTER (cohort_week + 21 < '2024-03-04') AS week_3,
       avg((4 IN ages)::INT) FILTER (cohort_week + 28 < '2024-03-04') AS week_4,
       avg((5 IN ages)::INT) FILTER (cohort_week + 35 < '2024-03-04') AS week_5,
       avg((6 IN ages)::INT) FILTER (cohort_week + 42 < '2024-03-04') AS week_6
FROM users
GROUP BY ALL

WITH
-- include first_visits
cells AS (
  SELECT cohort_week, channel, age_weeks, count(DISTINCT f.user_id) AS cohort_size, coalesce(sum(revenue), 0) AS revenue
  FROM first_visits f
  CROSS JOIN (SELECT i::INT AS age_weeks FROM range(8) steps(i))
  LEFT JOIN (SELECT DISTINCT * FROM purchases) p
    ON p.user_id = f.user_id AND date_trunc('week', ts) = cohort_week + 7 * age_weeks
  WHERE cohort_week + 7 * age_weeks < '2024-03-04'
  GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_week, channel ORDER BY age_weeks) AS cumulative_revenue,
       cumulative_revenue / cohort_size AS ltv
FROM cells

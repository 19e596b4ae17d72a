-- The figures of daily_report, without the wording of its message.
WITH buckets AS (SELECT DATE '2024-03-03' - i::INT AS bucket_start, 1 AS width FROM range(8) steps(i)),
-- include key_metrics
summary AS (
  SELECT DATE '2024-03-03' AS report_date, metric,
         max(value) FILTER (bucket_start = '2024-03-03') AS value,
         max(value) FILTER (bucket_start = '2024-03-02') AS day_before,
         max(value) FILTER (bucket_start = '2024-02-25') AS week_before,
         avg(value) FILTER (bucket_start < '2024-03-03') AS week_mean
  FROM key_metrics
  GROUP BY metric
)
SELECT *, value / nullif(day_before, 0) - 1 AS day_change, value / nullif(week_before, 0) - 1 AS week_change,
       value / nullif(week_mean, 0) - 1 AS mean_change
FROM summary

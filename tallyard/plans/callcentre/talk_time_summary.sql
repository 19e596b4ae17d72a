WITH talks AS (
  SELECT centre_id, direction, talk_s, quantile_cont(talk_s, 0.25) OVER own AS q1,
         quantile_cont(talk_s, 0.75) OVER own AS q3,
         talk_s BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
  FROM (SELECT DISTINCT * FROM call_log WHERE NOT is_missed AND talk_s >= 0)
  WINDOW own AS (PARTITION BY centre_id, direction)
)
SELECT centre_id, direction, count(*) AS calls, avg(talk_s) AS mean, stddev_samp(talk_s) AS sd,
       q1, median(talk_s) AS median, q3, min(talk_s) FILTER (inside) AS whisker_low,
       max(talk_s) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM talks
GROUP BY ALL

-- Tukey's fences around the 24 values before each one in series(label, bucket_start, value).
fences AS (
  SELECT *, if(count(value) OVER earlier = 24, quantile_cont(value, [0.25, 0.5, 0.75]) OVER earlier, NULL) AS q,
         q[1] - 3 * (q[3] - q[1]) AS lower, q[3] + 3 * (q[3] - q[1]) AS upper,
         coalesce(value < lower - 1e-12 OR value > upper + 1e-12, false) AS outside
  FROM series
  WINDOW earlier AS (PARTITION BY label ORDER BY bucket_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
),

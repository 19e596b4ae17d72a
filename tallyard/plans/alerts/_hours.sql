buckets AS (
  SELECT bucket_start, INTERVAL 1 HOUR AS width
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR) steps(bucket_start)
),

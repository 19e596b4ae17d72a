calls AS (
  SELECT DISTINCT *, if(direction = 'in', is_missed::INT, NULL) AS missed,
         if(direction = 'in' AND wait_s >= 0, wait_s, NULL) AS wait
  FROM call_log
),

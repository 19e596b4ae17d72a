WITH waits AS (
  SELECT direction, min(wait_s::BIGINT) OVER () AS low, max(wait_s) OVER () - low AS span,
         if(wait_s = low + span, 50, (wait_s - low) * 50 // nullif(span, 0) + 1) AS own_bin
  FROM (SELECT DISTINCT * FROM call_log WHERE wait_s >= 0)
)
SELECT direction, bin::INT AS bin, low + span * (bin - 1) / 50 AS bin_low, low + span * bin / 50 AS bin_high,
       count(*) FILTER (own_bin = bin) AS calls, calls / count(*) AS share
FROM waits, range(1, 51) bins(bin)
GROUP BY direction, bin, low, span

WITH
-- include calls
criteria AS (
  SELECT agent_id, if(count(missed) >= 10, avg(missed), NULL) AS missed_share,
         if(count(wait) >= 10, avg(wait), NULL) AS mean_wait,
         if(count_if(direction = 'out') >= 10, count_if(direction = 'out') / count(DISTINCT ts::DATE), NULL)
           AS outbound_per_day
  FROM calls WHERE agent_id IS NOT NULL GROUP BY ALL
)
SELECT *, quantile_cont(missed_share, 0.9) OVER () AS missed_limit, quantile_cont(mean_wait, 0.9) OVER () AS wait_limit,
       quantile_cont(outbound_per_day, 0.1) OVER () AS outbound_limit,
       coalesce(missed_share > missed_limit + 1e-12, false) AS misses_many,
       coalesce(mean_wait > wait_limit + 1e-12, false) AS waits_long,
       coalesce(outbound_per_day < outbound_limit - 1e-12, false) AS calls_little
FROM criteria
QUALIFY misses_many OR waits_long OR calls_little

WITH
-- include calls
criteria AS (
  SELECT centre_id, unnest(['missed_share', 'mean_wait', 'outbound_per_day']) AS criterion,
         unnest([avg(missed), avg(wait), count_if(direction = 'out') / count(DISTINCT ts::DATE)]) AS value,
         unnest([count(missed), count(wait), count_if(direction = 'out')]) AS basis
  FROM calls WHERE agent_id IS NOT NULL GROUP BY centre_id, agent_id
),
judged AS (
  SELECT *, if(criterion = 'outbound_per_day', quantile_cont(value, 0.1) OVER own, quantile_cont(value, 0.9) OVER own)
              AS threshold
  FROM criteria
  WHERE basis >= 10
  WINDOW own AS (PARTITION BY centre_id, criterion)
)
SELECT centre_id, criterion, count(*) AS agents, median(value) AS median, threshold,
       count(*) FILTER (if(criterion = 'outbound_per_day', threshold - value, value - threshold) > 1e-12)
         AS agents_beyond
FROM judged
GROUP BY ALL

-- The hours that metric_alerts reports, without the wording of its messages.
WITH
-- include hours
-- include key_metrics
series AS (SELECT metric AS label, bucket_start, value FROM key_metrics),
-- include fences
SELECT label AS metric, bucket_start AS hour_start, value, lower, upper, value / nullif(q[2], 0) - 1 AS deviation
FROM fences
QUALIFY outside AND NOT lag(outside) OVER (PARTITION BY label ORDER BY bucket_start)

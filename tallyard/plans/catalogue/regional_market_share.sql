WITH
-- include titles
totals AS (
  SELECT market, dimension, category, sum(amount) AS amount
  FROM (UNPIVOT sales ON genre, platform, age_rating INTO NAME dimension VALUE category)
  GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY market, dimension), 0) AS share,
       (dense_rank() OVER (PARTITION BY market, dimension ORDER BY amount DESC))::INT AS position
FROM totals

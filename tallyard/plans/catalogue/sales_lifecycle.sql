WITH
-- include titles
selling AS (
  SELECT if(title_id IS NULL, 'platform', 'title') AS entity, platform, title_id, sales_year, sum(amount) AS total
  FROM sales
  WHERE sales_year BETWEEN 1950 AND 2030
  GROUP BY platform, sales_year, ROLLUP (title_id)
  HAVING total > 0
)
SELECT entity, platform, title_id, min(sales_year) AS first_year,
       first(sales_year ORDER BY total DESC, sales_year) AS peak_year, max(sales_year) AS last_year,
       last_year - first_year + 1 AS lifespan, max(total) AS peak_amount
FROM selling
GROUP BY entity, platform, title_id

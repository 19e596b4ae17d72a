WITH
-- include titles
years AS (
  SELECT platform, unnest(range(min(sales_year), max(sales_year) + 1))::INT AS sales_year
  FROM sales WHERE sales_year BETWEEN 1950 AND 2030 GROUP BY platform
),
totals AS (
  SELECT platform, sales_year, count(DISTINCT title_id) AS titles, coalesce(sum(amount), 0) AS amount
  FROM years LEFT JOIN sales USING (platform, sales_year)
  GROUP BY ALL
)
SELECT t.*, if(p.amount > 0, t.amount / p.amount - 1, NULL) AS growth
FROM totals t LEFT JOIN totals p ON p.platform = t.platform AND p.sales_year = t.sales_year - 1

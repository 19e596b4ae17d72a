WITH years AS (
  SELECT r_name,
         EXISTS (FROM orders WHERE o_custkey = c_custkey AND year(o_orderdate) = 1999) AS earlier,
         EXISTS (FROM orders WHERE o_custkey = c_custkey AND year(o_orderdate) = 2000) AS later
  FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
)
SELECT r_name AS region_name, count(*) AS customers, count(*) FILTER (earlier AND later) AS kept,
       count(*) FILTER (earlier AND NOT later) AS lapsed, count(*) FILTER (NOT earlier AND later) AS gained,
       count(*) FILTER (NOT earlier AND NOT later) AS idle, lapsed / nullif(kept + lapsed, 0) AS lapse_rate
FROM years
GROUP BY r_name

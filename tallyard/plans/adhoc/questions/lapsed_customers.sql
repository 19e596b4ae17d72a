-- Customers kept, lost and gained in each region from :year to the next.
WITH ordered AS (
  SELECT o_custkey,
         bool_or(year(o_orderdate) = :year) AS in_first,
         bool_or(year(o_orderdate) > :year) AS in_second
  FROM orders
  WHERE o_orderdate >= make_date(:year, 1, 1) AND o_orderdate < make_date(:year + 2, 1, 1)
  GROUP BY o_custkey
)
SELECT r_name AS region_name,
       count(*) AS customers,
       count_if(in_first AND in_second) AS kept,
       count_if(NOT in_second) AS lapsed,
       count_if(NOT in_first) AS gained,
       count_if(o_custkey IS NULL) AS idle,
       try_divide(count_if(NOT in_second), count_if(in_first)) AS lapse_rate
FROM customer
LEFT JOIN ordered ON o_custkey = c_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY r_name

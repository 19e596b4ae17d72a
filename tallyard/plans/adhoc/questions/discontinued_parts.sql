-- Parts that were shipped in :year but not in the next, by brand.
WITH discontinued AS (
  SELECT l_partkey
  FROM lineitem
  WHERE l_shipdate >= make_date(:year, 1, 1) AND l_shipdate < make_date(:year + 2, 1, 1)
  GROUP BY l_partkey
  HAVING NOT bool_or(year(l_shipdate) > :year)
)
SELECT p_brand, count(*) AS parts, avg(p_retailprice) AS mean_price
FROM discontinued
JOIN part ON p_partkey = l_partkey
GROUP BY p_brand

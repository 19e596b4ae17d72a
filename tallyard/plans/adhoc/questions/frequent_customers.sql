-- Customers who order at least :factor times as often, from :since until before :until, as their segment's mean.
WITH ordered AS (
  SELECT o_custkey,
         count(*) AS order_count,
         -- Spark sorts NaN above infinity, so this skips both.
         sum(o_totalprice) FILTER (WHERE abs(o_totalprice) < double('infinity')) AS total_price
  FROM orders
  WHERE o_orderdate >= :since AND o_orderdate < :until
  GROUP BY o_custkey
),
customers AS (
  SELECT c_custkey, c_name, c_mktsegment AS segment, coalesce(order_count, 0) AS order_count, total_price
  FROM customer
  LEFT JOIN ordered ON o_custkey = c_custkey
),
segments AS (
  SELECT segment, count(*) AS customers, sum(order_count) AS orders
  FROM customers
  GROUP BY segment
),
-- There are only a few segments, so each is repeated to spread its customers over many tasks.
salted AS (
  SELECT *, explode(sequence(0, 1023)) AS salt FROM segments
)
SELECT c_custkey, c_name, c.segment, order_count, s.orders / s.customers AS segment_mean, total_price
FROM customers c
JOIN salted s ON c.segment <=> s.segment AND pmod(hash(c_custkey), 1024) = s.salt
WHERE order_count > 0 AND CAST(order_count AS DECIMAL(19)) * s.customers >= :factor * s.orders

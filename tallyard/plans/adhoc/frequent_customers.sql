SELECT c_custkey, c_name, c_mktsegment AS segment, count(o_orderkey) AS order_count,
       avg(order_count) OVER peers AS segment_mean, sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS total_price
FROM customer
LEFT JOIN orders ON o_custkey = c_custkey AND o_orderdate >= '1997-01-01' AND o_orderdate < '1999-01-01'
GROUP BY c_custkey, c_name, c_mktsegment
WINDOW peers AS (PARTITION BY c_mktsegment)
QUALIFY order_count > 0 AND order_count * count(*) OVER peers >= 2 * sum(order_count) OVER peers

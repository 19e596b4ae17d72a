SELECT n_name, s_suppkey, s_name, count(DISTINCT l_orderkey) AS order_count, count(DISTINCT l_partkey) AS part_count,
       count(*) OVER (PARTITION BY n_name) AS qualifying_suppliers
FROM lineitem
JOIN part ON p_partkey = l_partkey AND p_size > 25
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey
GROUP BY n_name, s_suppkey, s_name
HAVING order_count >= 5
QUALIFY row_number() OVER (PARTITION BY n_name ORDER BY order_count DESC, s_suppkey) = 1

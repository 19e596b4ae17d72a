-- Each nation's supplier with the most orders for parts larger than :size, among those with :least orders or more.
WITH sampled AS (
  SELECT l_partkey, count(*) AS lines FROM lineitem TABLESAMPLE (1 PERCENT) REPEATABLE (0) GROUP BY l_partkey
),
-- At most 200 best sellers. Each is repeated to spread its lines over many tasks, which changes no result.
busy AS (
  SELECT collect_list(l_partkey) AS parts FROM sampled WHERE 200 * lines >= (SELECT sum(lines) FROM sampled)
),
large_parts AS (
  SELECT p_partkey, explode(sequence(0, if(is_busy, 1023, 0))) AS salt
  FROM (SELECT p_partkey, array_contains((SELECT parts FROM busy), p_partkey) AS is_busy FROM part WHERE p_size > :size)
),
salted AS (
  SELECT *, if(array_contains((SELECT parts FROM busy), l_partkey), pmod(hash(l_orderkey), 1024), 0) AS salt
  FROM lineitem
),
served AS (
  SELECT l_suppkey, count(DISTINCT l_orderkey) AS order_count, count(DISTINCT l_partkey) AS part_count
  FROM salted l
  SEMI JOIN large_parts p ON l_partkey = p_partkey AND l.salt = p.salt
  GROUP BY l_suppkey
  HAVING order_count >= :least
),
nations AS (
  SELECT n_name,
         min_by(struct(s_suppkey, s_name, order_count, part_count), struct(-order_count, s_suppkey)) AS best,
         count(*) AS qualifying_suppliers
  FROM served
  JOIN supplier ON s_suppkey = l_suppkey
  JOIN nation ON n_nationkey = s_nationkey
  GROUP BY n_name
)
SELECT n_name, best.*, qualifying_suppliers
FROM nations

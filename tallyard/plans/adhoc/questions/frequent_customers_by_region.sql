-- Where the frequent customers of an earlier answer live, and their share of each region's customers.
SELECT r_name AS region_name,
       count(*) AS customers,
       count(f.c_custkey) AS frequent_customers,
       count(f.c_custkey) / count(*) AS frequent_share,
       sum(f.total_price) AS frequent_spend
FROM customer c
LEFT JOIN frequent_customers f ON f.c_custkey = c.c_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY r_name

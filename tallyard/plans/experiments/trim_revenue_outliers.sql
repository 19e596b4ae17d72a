WITH
-- include shop_units
SELECT experiment, user_id, arm, orders, revenue,
       round(quantile_cont(revenue::DOUBLE, 0.01) OVER (PARTITION BY experiment), 6) AS lower,
       round(quantile_cont(revenue::DOUBLE, 0.99) OVER (PARTITION BY experiment), 6) AS upper
FROM units
WHERE surface = 'shop' AND orders > 0
QUALIFY revenue BETWEEN lower AND upper

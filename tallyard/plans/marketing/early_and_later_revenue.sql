-- The users that lifetime_value_forecast scores, and what they paid.
WITH
-- include first_visits
SELECT user_id, acquired_on,
       coalesce(sum(revenue) FILTER (ts::DATE - acquired_on BETWEEN 0 AND 6), 0) AS early_revenue,
       if(acquired_on > '2024-02-05', NULL, coalesce(sum(revenue) FILTER (ts::DATE - acquired_on BETWEEN 7 AND 27), 0))
         AS later_revenue
FROM first_visits LEFT JOIN (SELECT DISTINCT * FROM purchases WHERE revenue > 0) USING (user_id)
WHERE acquired_on >= '2024-01-23' AND acquired_on < '2024-02-27'
GROUP BY user_id, acquired_on

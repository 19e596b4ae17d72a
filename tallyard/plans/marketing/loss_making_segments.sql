WITH
-- include first_visits
users AS (
  SELECT channel, country, device,
         (SELECT coalesce(sum(spend), 0) FROM (SELECT DISTINCT * FROM ad_costs) c
          WHERE c.channel IS NOT DISTINCT FROM f.channel AND spend_date = acquired_on)
           / count(*) OVER (PARTITION BY channel, acquired_on) AS share_of_spend,
         (SELECT coalesce(sum(revenue), 0) FROM (SELECT DISTINCT * FROM purchases) p
          WHERE p.user_id = f.user_id AND ts::DATE - acquired_on BETWEEN 0 AND 27) AS paid
  FROM first_visits f LEFT JOIN app_users USING (user_id)
  WHERE acquired_on >= '2024-01-01' AND acquired_on < '2024-02-06'
)
SELECT channel, country, device, count(*) AS users, sum(share_of_spend) AS cost, sum(paid) AS revenue,
       revenue - cost AS profit, if(cost > 1e-9, revenue / cost, NULL) AS roi
FROM users
GROUP BY channel, country, device

WITH
-- include first_visits
kept AS (FROM first_visits WHERE acquired_on >= '2024-01-01' AND acquired_on < '2024-02-06'),
channels AS (
  SELECT channel, count(user_id) AS users, coalesce(sum(spend), 0) AS spend
  FROM (
    SELECT channel, user_id FROM kept
    UNION ALL BY NAME
    SELECT DISTINCT * FROM ad_costs WHERE spend_date >= '2024-01-01' AND spend_date < '2024-02-06'
  )
  GROUP BY ALL
),
curves AS (
  SELECT c.*, age, (
    SELECT coalesce(sum(revenue), 0) FROM kept k JOIN (SELECT DISTINCT * FROM purchases) USING (user_id)
    WHERE k.channel IS NOT DISTINCT FROM c.channel AND ts::DATE - acquired_on BETWEEN 0 AND age
  ) AS so_far
  FROM channels c, range(28) steps(age)
)
SELECT channel, users, spend, arg_max(so_far, age) AS revenue, spend / nullif(users, 0) AS cac,
       revenue / nullif(users, 0) AS ltv, revenue - spend AS profit, if(spend > 0, revenue / spend, NULL) AS roi,
       (min(age) FILTER (spend > 0 AND so_far >= spend))::INT AS payback_day
FROM curves
GROUP BY channel, users, spend

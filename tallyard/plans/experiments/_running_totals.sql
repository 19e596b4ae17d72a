-- include shop_units
days AS (
  SELECT experiment, unnest(range(starts_at::DATE, ends_at, INTERVAL 1 DAY))::DATE AS event_date
  FROM experiments WHERE surface = 'shop'
),
running AS (
  SELECT experiment, arm, control_arm, event_date,
         count(DISTINCT user_id) FILTER (first_assigned_at::DATE <= event_date) AS users,
         count(DISTINCT user_id) FILTER (ts::DATE <= event_date) AS buyers,
         count(*) FILTER (ts::DATE <= event_date) AS orders,
         coalesce(sum(revenue) FILTER (ts::DATE <= event_date), 0) AS revenue
  FROM member_orders JOIN days USING (experiment)
  GROUP BY ALL
),

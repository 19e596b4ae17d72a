enrolled AS (
  SELECT experiment, user_id, surface, starts_at, ends_at, control_arm,
         min(arm) AS arm, count(DISTINCT arm) AS arms, min(assigned_at) AS first_assigned_at
  FROM assignments JOIN experiments USING (experiment)
  GROUP BY ALL
),
members AS (
  SELECT * FROM enrolled WHERE arms = 1 AND first_assigned_at >= starts_at AND first_assigned_at < ends_at
),

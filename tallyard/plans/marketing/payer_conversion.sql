WITH
-- include first_visits
users AS (
  SELECT channel, (
    SELECT min(ts)::DATE FROM purchases p WHERE p.user_id = f.user_id AND revenue > 0 AND ts::DATE >= acquired_on
  ) - acquired_on AS converts_at
  FROM first_visits f
  WHERE acquired_on <= '2024-02-05'
)
SELECT channel, age_days, count(*) AS users, count(*) FILTER (converts_at = age_days) AS new_payers,
       count(*) FILTER (converts_at <= age_days) AS payers, payers / count(*) AS conversion
FROM users, (SELECT i::INT AS age_days FROM range(28) steps(i))
GROUP BY channel, age_days

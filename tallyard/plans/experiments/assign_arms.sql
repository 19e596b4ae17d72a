WITH entries AS (
  SELECT experiment, unnest(planned_arms, recursive := true), generate_subscripts(planned_arms, 1) AS place
  FROM experiments
),
shares AS (
  SELECT *, sum(weight) OVER (PARTITION BY experiment ORDER BY place) AS cumulative,
         sum(weight) OVER (PARTITION BY experiment) AS total
  FROM entries
  WHERE arm IS NOT NULL AND weight > 0
),
tickets AS (
  SELECT experiment, user_id, ('0x' || md5(experiment || ':' || user_id)[:8])::BIGINT AS ticket
  FROM experiments, app_users
)
SELECT experiment, user_id, ticket, arg_min(arm, place) AS arm
FROM tickets JOIN shares USING (experiment)
WHERE cumulative * 4294967296 > ticket * total
GROUP BY ALL

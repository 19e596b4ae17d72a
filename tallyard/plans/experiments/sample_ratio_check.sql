WITH
-- include members
planned AS (
  SELECT experiment, arm, sum(weight) AS share,
         (SELECT count(*) FROM members m WHERE m.experiment = p.experiment AND m.arm = p.arm) AS observed
  FROM (SELECT experiment, unnest(planned_arms, recursive := true) FROM experiments) p
  WHERE arm IS NOT NULL AND weight > 0
  GROUP BY experiment, arm
),
sized AS (
  SELECT experiment, arm, observed, share * sum(observed) OVER whole / sum(share) OVER whole AS expected,
         ((SELECT count(*) FROM members m WHERE m.experiment = p.experiment) - sum(observed) OVER whole)::BIGINT
           AS unplanned_users,
         (count(*) OVER whole - 1)::INT AS df
  FROM planned p
  WINDOW whole AS (PARTITION BY experiment)
),
tested AS (
  SELECT *, if(df = 0, NULL, sum((observed - expected) ** 2 / nullif(expected, 0)) OVER (PARTITION BY experiment))
              AS chi_square
  FROM sized
),
-- include chi_square_p
SELECT *, coalesce(p_value < 0.001, false) AS mismatch FROM with_p

-- include nodes
-- The upper tail of tested(chi_square, df).
with_p AS (
  SELECT *, (
    SELECT sum(weight / 2 * exp(
      (df / 2 - 1) * ln((chi_square + beyond) / 2) - (chi_square + beyond) / 2 - lgamma(nullif(df, 0) / 2)))
    FROM nodes
  ) AS p_value
  FROM tested
),

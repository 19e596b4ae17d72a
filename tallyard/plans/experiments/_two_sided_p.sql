-- include nodes
-- The two-sided p-value of tested(score, df): Student's, or the normal one where df is null.
with_p AS (
  SELECT *, (
    SELECT 2 * sum(weight * CASE
      WHEN df IS NULL THEN exp(-((abs(score) + beyond) ** 2) / 2) / sqrt(2 * pi())
      ELSE exp(lgamma((df + 1) / 2) - lgamma(df / 2) - (df + 1) / 2 * ln(1 + (abs(score) + beyond) ** 2 / df))
           / sqrt(df * pi()) END)
    FROM nodes
  ) AS p_value
  FROM tested
),

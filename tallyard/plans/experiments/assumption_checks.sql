WITH
-- include feed_units
-- include nodes
centred AS (
  SELECT experiment, arm, views - avg(views) OVER own AS from_mean, abs(views - median(views) OVER own) AS from_median
  FROM units
  WINDOW own AS (PARTITION BY experiment, arm)
),
spreads AS (
  SELECT *, avg(from_median) OVER (PARTITION BY experiment, arm) AS of_arm,
         avg(from_median) OVER (PARTITION BY experiment) AS overall
  FROM centred
),
anova AS (
  SELECT experiment, nullif(count(DISTINCT arm) - 1, 0) AS d1, nullif(count(*) - count(DISTINCT arm), 0) AS d2,
         (sum((of_arm - overall) ** 2) / d1) / (nullif(sum((from_median - of_arm) ** 2), 0) / d2) AS f
  FROM spreads
  GROUP BY experiment
),
shapes AS (
  SELECT experiment, arm, count(*) AS n,
         avg(from_mean ** 3) / nullif(avg(from_mean ** 2), 0) ** 1.5 AS skewness,
         avg(from_mean ** 4) / nullif(avg(from_mean ** 2), 0) ** 2 - 3 AS excess_kurtosis,
         n / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS jarque_bera, exp(-jarque_bera / 2) AS p_normal
  FROM centred
  GROUP BY experiment, arm
)
SELECT shapes.*, f AS brown_forsythe, (
  SELECT sum(weight * exp(lgamma((d1 + d2) / 2) - lgamma(d1 / 2) - lgamma(d2 / 2) + d1 / 2 * ln(d1 / d2)
                          + (d1 / 2 - 1) * ln(f + beyond) - (d1 + d2) / 2 * ln(1 + d1 * (f + beyond) / d2)))
  FROM nodes
) AS p_equal_variance
FROM shapes JOIN anova USING (experiment)

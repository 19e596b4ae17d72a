-- Pearson's test over every cell of each table in observations(label, x, y).
cells AS (
  SELECT label, x, y, xs.n * ys.n / total.n AS expected, coalesce(both_ways.n, 0) AS observed
  FROM (SELECT label, count(*) AS n FROM observations GROUP BY ALL) total
  JOIN (SELECT label, x, count(*) AS n FROM observations GROUP BY ALL) xs USING (label)
  JOIN (SELECT label, y, count(*) AS n FROM observations GROUP BY ALL) ys USING (label)
  LEFT JOIN (SELECT label, x, y, count(*) AS n FROM observations GROUP BY ALL) both_ways USING (label, x, y)
),
tested AS (
  SELECT label, sum(observed)::BIGINT AS users,
         ((count(DISTINCT x) - 1) * (count(DISTINCT y) - 1))::INT AS df,
         CASE WHEN df > 0 THEN sum((observed - expected) ** 2 / expected) END AS chi_square,
         least(count(DISTINCT x), count(DISTINCT y)) AS shorter_side,
         count(*) FILTER (expected < 5) AS sparse_cells
  FROM cells
  GROUP BY label
),
-- include chi_square_p

WITH
-- include running_totals
daily AS (
  SELECT *, users - lag(buyers, 1, 0) OVER so_far AS waiting, buyers - lag(buyers, 1, 0) OVER so_far AS won
  FROM running
  WINDOW so_far AS (PARTITION BY experiment, arm ORDER BY event_date)
),
pairs AS (
  SELECT a.experiment, a.arm, a.event_date,
         c.users AS users_control, c.buyers AS buyers_control, a.users AS users_arm, a.buyers AS buyers_arm,
         (a.waiting + c.waiting)::DOUBLE AS n, (a.won + c.won)::DOUBLE AS k,
         if(n > 0, a.won - k * a.waiting / n, 0) AS excess,
         if(n > 1, k * (n - k) * a.waiting * c.waiting / (n * n * (n - 1)), 0) AS spread
  FROM daily a
  JOIN daily c ON c.experiment = a.experiment AND c.event_date = a.event_date AND c.arm = a.control_arm
  WHERE a.arm <> c.arm
),
scores AS (
  SELECT *, sum(excess) OVER so_far AS s, sum(spread) OVER so_far AS v
  FROM pairs
  WINDOW so_far AS (PARTITION BY experiment, arm ORDER BY event_date)
),
tests AS (
  SELECT *, sqrt((v + 25) * ln((1 + v / 25) / (0.05 * 0.05))) AS margin,
         least(1, min(sqrt(1 + v / 25) * exp(-s * s / (2 * (v + 25)))) OVER so_far) AS p_value
  FROM scores
  WINDOW so_far AS (PARTITION BY experiment, arm ORDER BY event_date)
)
SELECT experiment, arm, event_date, users_control, buyers_control, users_arm, buyers_arm, s AS excess_buyers,
       s / nullif(v, 0) AS log_rate_ratio, (s - margin) / nullif(v, 0) AS ci_low, (s + margin) / nullif(v, 0) AS ci_high,
       p_value, p_value < 0.05 AS decided
FROM tests

-- Double-exponential quadrature: sum(weight * f(x + beyond)) integrates f from x to infinity.
nodes AS (
  SELECT exp(pi() / 2 * sinh(i / 64)) AS beyond, beyond * pi() / 2 * cosh(i / 64) / 64 AS weight
  FROM range(-288, 289) steps(i)
),

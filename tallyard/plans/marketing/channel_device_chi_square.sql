WITH
-- include first_visits
observations AS (
  SELECT coalesce('=' || country, '') AS label, channel AS x, device AS y
  FROM first_visits LEFT JOIN app_users USING (user_id)
  WHERE channel IS NOT NULL AND device IS NOT NULL
),
-- include independence
SELECT nullif(label, '')[2:] AS country, users, df, chi_square, p_value,
       sqrt(chi_square / (users * nullif(shorter_side - 1, 0))) AS cramers_v, sparse_cells
FROM with_p

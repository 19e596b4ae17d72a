WITH
-- include members
attributes AS (
  SELECT experiment, arm, unnest(['gender', 'country', 'os', 'traffic_source']) AS dimension,
         unnest([gender, country, os, traffic_source]) AS value
  FROM members LEFT JOIN app_users USING (user_id)
),
observations AS (
  SELECT [experiment, dimension] AS label, arm AS x, coalesce('=' || value, 'null') AS y FROM attributes
),
-- include independence
SELECT label[1] AS experiment, label[2] AS dimension, users, df, chi_square, p_value,
       coalesce(p_value < 0.05, false) AS unbalanced
FROM with_p

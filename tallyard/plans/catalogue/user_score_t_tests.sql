WITH rated AS (
  SELECT lower(trim(genre, ' ')) AS name, TRY_CAST(replace(user_score, ',', '.') AS DECIMAL(38, 30)) AS value
  FROM game_titles
  WHERE regexp_full_match(trim(user_score, ' '), '[0-9]+([.,][0-9]+)?') AND value <= 10 AND name <> ''
),
genres AS (
  SELECT name, count(*) AS n, avg(value::DOUBLE) AS mean, var_samp(value) AS var, var / n AS part
  FROM rated GROUP BY name HAVING n >= 2
),
tested AS (
  SELECT a.name AS genre_a, b.name AS genre_b, test, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
         sqrt(if(test = 'welch', a.part + b.part,
                 ((a.n - 1) * a.var + (b.n - 1) * b.var) / (a.n + b.n - 2) * (1 / a.n + 1 / b.n))) AS std_error,
         (b.mean - a.mean) / nullif(std_error, 0) AS score,
         CASE WHEN std_error = 0 THEN NULL WHEN test = 'student' THEN a.n + b.n - 2
              ELSE (a.part + b.part) ** 2 / (a.part ** 2 / (a.n - 1) + b.part ** 2 / (b.n - 1)) END AS df
  FROM genres a JOIN genres b ON a.name < b.name, unnest(['welch', 'student']) tests(test)
),
-- include two_sided_p
SELECT * RENAME (score AS t) FROM with_p

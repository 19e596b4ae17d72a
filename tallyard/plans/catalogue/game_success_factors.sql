WITH
-- include titles
items AS (
  SELECT (SELECT coalesce(sum(amount), 0) FROM sales s WHERE s.title_id = t.title_id) AS success,
         unnest(['platform', 'genre', 'age_rating', 'critic_score']) AS factor,
         unnest([platform, genre, age_rating, CASE
           WHEN NOT regexp_full_match(critic_score, '[0-9]+') THEN 'unknown'
           WHEN TRY_CAST(critic_score AS DOUBLE) < 75 THEN 'low'
           WHEN TRY_CAST(critic_score AS DOUBLE) <= 100 THEN 'high'
           ELSE 'unknown' END]) AS level
  FROM titles t
),
sides AS (
  SELECT factor, l.level, i.level = l.level AS is_own, count(*) AS n, avg(success) AS mean, var_samp(success) AS var,
         var / n AS part
  FROM (SELECT DISTINCT factor, level FROM items) l JOIN items i USING (factor)
  GROUP BY factor, l.level, is_own
),
tested AS (
  SELECT 1 AS family, a.factor, a.level, a.n AS titles, a.mean AS mean_sales, o.mean AS other_mean,
         (a.mean - o.mean) / nullif(sqrt((a.var + o.var) / 2), 0) AS effect_size,
         (a.mean - o.mean) / nullif(sqrt(a.part + o.part), 0) AS score,
         (a.part + o.part) ** 2 / nullif(a.part ** 2 / (a.n - 1) + o.part ** 2 / (o.n - 1), 0) AS df
  FROM sides a LEFT JOIN sides o ON o.factor = a.factor AND o.level = a.level AND NOT o.is_own
  WHERE a.is_own
),
-- include adjusted
SELECT factor, level, titles, mean_sales, other_mean, effect_size, score AS t, p_value, p_holm FROM adjusted

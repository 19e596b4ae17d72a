WITH
-- include titles
scored AS (
  SELECT platform, (SELECT sum(amount) FROM sales s WHERE s.title_id = t.title_id) AS y,
         unnest(['critic_score', 'user_score']) AS score_name, unnest([critic_score, user_score]) AS text,
         unnest([100, 10]) AS top
  FROM titles t
),
pairs AS (
  SELECT score_name, unnest(['platform', 'all']) AS scope, unnest([platform, NULL]) AS platform,
         TRY_CAST(replace(text, ',', '.') AS DECIMAL(38, 30)) AS x, y
  FROM scored
  WHERE y IS NOT NULL AND regexp_full_match(text, '[0-9]+([.,][0-9]+)?') AND x <= top
),
ranked AS (
  SELECT *, rank() OVER (own ORDER BY x) - rank() OVER (own ORDER BY x DESC) AS x_rank,
         rank() OVER (own ORDER BY y) - rank() OVER (own ORDER BY y DESC) AS y_rank
  FROM pairs
  WINDOW own AS (PARTITION BY score_name, scope, platform)
)
SELECT score_name, scope, platform, count(*) AS pairs,
       nullif(corr(x, y), 'NaN') AS pearson, nullif(corr(x_rank, y_rank), 'NaN') AS spearman
FROM ranked
GROUP BY ALL

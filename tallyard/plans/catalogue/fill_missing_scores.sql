WITH
-- include titles
known AS (
  SELECT title_id, genre,
         if(regexp_full_match(critic_score, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(critic_score AS DECIMAL(38, 30)) <= 100,
            TRY_CAST(critic_score AS DOUBLE), NULL) AS own,
         median(own) OVER (PARTITION BY genre) AS of_genre, median(own) OVER () AS of_all
  FROM titles
)
SELECT title_id, genre, coalesce(own, of_genre, of_all) AS score,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN of_genre IS NOT NULL THEN 'genre'
            WHEN of_all IS NOT NULL THEN 'all' ELSE 'none' END AS origin
FROM known

titles AS (
  SELECT title_id, coalesce(nullif(lower(trim(COLUMNS(['platform', 'genre', 'age_rating']), ' ')), ''), 'unknown'),
         trim(COLUMNS(['critic_score', 'user_score']), ' ')
  FROM game_titles
),
sales AS (
  SELECT s.*, coalesce(COLUMNS(['platform', 'genre', 'age_rating']), 'unknown')
  FROM (SELECT DISTINCT * FROM game_sales WHERE amount IS NOT NULL) s LEFT JOIN titles USING (title_id)
),

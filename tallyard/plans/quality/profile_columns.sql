WITH counts AS (
  SELECT 'feed_actions' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT t) AS repeated_rows,
         {nulls: count(*) - count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))}
  FROM feed_actions t
  UNION ALL BY NAME
  SELECT 'app_users' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT t) AS repeated_rows,
         {nulls: count(*) - count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))}
  FROM app_users t
  UNION ALL BY NAME
  SELECT 'game_titles' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT t) AS repeated_rows,
         {nulls: count(*) - count(COLUMNS(*)), kinds: count(DISTINCT COLUMNS(*))}
  FROM game_titles t
)
SELECT table_name, column_name, row_count, repeated_rows, found.nulls AS null_count,
       found.nulls / nullif(row_count, 0) AS null_share, found.kinds AS distinct_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count, repeated_rows)) INTO NAME column_name VALUE found)

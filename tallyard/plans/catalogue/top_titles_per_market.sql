SELECT market, sales_year,
       (row_number() OVER (PARTITION BY market, sales_year ORDER BY sum(amount) DESC, title_id))::INT AS position,
       title_id, title, sum(amount) AS amount
FROM (SELECT DISTINCT * FROM game_sales WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN game_titles USING (title_id)
GROUP BY market, sales_year, title_id, title
QUALIFY position <= 5

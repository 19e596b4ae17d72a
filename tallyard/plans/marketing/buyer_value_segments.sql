WITH dates AS (SELECT DATE '2024-01-08' + 7 * week::INT AS as_of FROM range(9) AS weeks(week)),
buyers AS (
    SELECT as_of, user_id, (as_of - max(ts)::DATE)::INT AS recency_days, count(*) AS orders, sum(revenue) AS revenue
    FROM (SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND revenue > 0) JOIN dates ON ts < as_of
    GROUP BY as_of, user_id),
graded AS (
    SELECT *, count(*) OVER (PARTITION BY as_of) AS n,
        (1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
        (1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY orders) - 1) // n)::INT AS f_score,
        (1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY revenue) - 1) // n)::INT AS m_score,
        CASE WHEN r_score >= 3 AND f_score + m_score >= 7 THEN 'loyal' WHEN r_score >= 3 THEN 'promising'
            WHEN f_score + m_score >= 7 THEN 'at_risk' ELSE 'lapsed' END AS segment
    FROM buyers)
SELECT present.* EXCLUDE (n), earlier.segment AS previous_segment
FROM graded AS present
LEFT JOIN graded AS earlier ON earlier.user_id = present.user_id AND earlier.as_of = present.as_of - 7

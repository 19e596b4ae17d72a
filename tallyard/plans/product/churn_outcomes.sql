-- The users that churn_risk_model scores, and what became of them.
SELECT user_id, count(DISTINCT ts::DATE) FILTER (ts < '2024-02-19') AS active_days, max(ts) < '2024-02-19' AS churned
FROM feed_actions
WHERE user_id IS NOT NULL AND ts >= '2024-02-05' AND ts < '2024-03-04'
GROUP BY user_id
HAVING active_days > 0

-- The messages of segment_report_outbox, without their ids.
SELECT report_date, coalesce(country, 'unknown') AS chat,
       format('{} {}: {} users, {} views, {} likes', report_date, chat, count(DISTINCT f.user_id),
              count(*) FILTER (action_type = 'view'), count(*) FILTER (action_type = 'like')) AS message
FROM app_users u
CROSS JOIN unnest([DATE '2024-03-02', DATE '2024-03-03']) dates(report_date)
LEFT JOIN (SELECT DISTINCT * FROM feed_actions) f ON f.user_id = u.user_id AND ts::DATE = report_date
GROUP BY report_date, chat

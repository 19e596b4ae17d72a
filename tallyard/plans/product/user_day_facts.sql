WITH
-- include user_days
SELECT user_id, event_date, os, country, user_days.* EXCLUDE (user_id, event_date)
FROM user_days LEFT JOIN app_users USING (user_id)

SELECT user_id FROM (
    SELECT user_id FROM feed_actions UNION SELECT user_id FROM message_actions
    UNION SELECT receiver_id FROM message_actions)
WHERE user_id IS NOT NULL
EXCEPT SELECT user_id FROM app_users

SELECT ts::DATE AS event_date, country, count(*) AS messages,
       count(DISTINCT user_id) AS senders, count(DISTINCT receiver_id) AS receivers,
       count(DISTINCT list_sort([user_id, receiver_id])) FILTER (user_id <> receiver_id) AS conversations,
       count(user_id) / nullif(senders, 0) AS messages_per_sender
FROM (SELECT DISTINCT * FROM message_actions) LEFT JOIN app_users USING (user_id)
GROUP BY event_date, country

SELECT *, count(*) OVER action AS copies
FROM shop_events
WINDOW action AS (PARTITION BY user_id, event_name, ts, if(user_id IS NULL, event_id, NULL))
QUALIFY row_number() OVER (action ORDER BY event_id) = 1

WITH
-- include first_visits
SELECT f.* EXCLUDE (acquired_on), country,
       EXISTS (FROM purchases p WHERE p.user_id = f.user_id AND revenue > 0) AS is_payer
FROM first_visits f LEFT JOIN app_users USING (user_id)

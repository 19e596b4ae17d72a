WITH
-- include feed_units
SELECT experiment, user_id, arm, views, likes,
       sum(likes) FILTER (arm = control_arm) OVER whole / nullif(sum(views) FILTER (arm = control_arm) OVER whole, 0)
         AS control_ctr,
       likes - control_ctr * views AS linearized
FROM units
WINDOW whole AS (PARTITION BY experiment)

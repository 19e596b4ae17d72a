WITH
-- include members
flags AS (
  SELECT experiment, user_id, if(arms = 1, arm, NULL) AS arm, first_assigned_at,
         arms > 1 AS several_arms,
         EXISTS (
           FROM assignments a JOIN experiments x USING (experiment)
           WHERE a.experiment = e.experiment AND a.user_id = e.user_id
             AND len(list_filter(planned_arms, lambda entry: entry.arm = a.arm)) = 0
         ) AS unplanned_arm,
         NOT (first_assigned_at >= starts_at AND first_assigned_at < ends_at) AS out_of_period,
         EXISTS (
           FROM enrolled o
           WHERE o.user_id = e.user_id AND o.experiment <> e.experiment AND o.surface = e.surface
             AND o.starts_at < e.ends_at AND e.starts_at < o.ends_at
         ) AS in_other,
         NOT if(
           surface = 'feed',
           EXISTS (FROM feed_actions f WHERE f.user_id = e.user_id AND ts >= first_assigned_at AND ts < ends_at),
           EXISTS (FROM shop_events s WHERE s.user_id = e.user_id AND ts >= first_assigned_at AND ts < ends_at)
         ) AS inactive
  FROM enrolled e
)
SELECT *, NOT (several_arms OR unplanned_arm OR out_of_period OR in_other) AS is_valid FROM flags

WITH
-- include outcomes
SELECT * EXCLUDE (control_arm) FROM outcomes

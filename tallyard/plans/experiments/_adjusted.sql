-- include two_sided_p
-- Corrections within each family of tested.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY p_value NULLS LAST) AS place,
         count(p_value) OVER (PARTITION BY family) AS tests
  FROM with_p
),
adjusted AS (
  SELECT *,
         if(p_value IS NULL, NULL, least(1, p_value * tests)) AS p_bonferroni,
         if(p_value IS NULL, NULL,
            least(1, max(p_value * (tests - place + 1)) OVER (PARTITION BY family ORDER BY place))) AS p_holm,
         if(p_value IS NULL, NULL,
            least(1, min(p_value * tests / place) OVER (PARTITION BY family ORDER BY place DESC))) AS p_bh
  FROM ranked
),

WITH
-- include calls
agents AS (
  SELECT agent_id, count(*) AS n, sum(missed)::BIGINT AS hits, sum(n) OVER () AS n_all, sum(hits) OVER () AS hits_all
  FROM calls WHERE agent_id IS NOT NULL AND missed IS NOT NULL GROUP BY agent_id
),
tested AS (
  SELECT 1 AS family, agent_id, n, hits, NULL::DOUBLE AS df, hits_all / n_all AS pooled,
         if(n >= 10 AND n < n_all, n_all - n, NULL) AS n_others,
         (hits / n - (hits_all - hits) / n_others) / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / n_others)), 0)
           AS score
  FROM agents
),
-- include adjusted
SELECT agent_id, n AS calls, hits AS missed, p_value, p_bonferroni, p_holm, p_bh FROM adjusted

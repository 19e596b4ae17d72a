WITH calls AS (
    SELECT DISTINCT *, ts + to_seconds(greatest(wait_s, 0)) AS answered,
        answered + to_seconds(CASE WHEN NOT is_missed THEN greatest(talk_s, 0) ELSE 0 END) AS ended
    FROM call_log),
shifts AS (
    SELECT centre_id, agent_id, min(ts) AS began, max(ended) AS ended
    FROM calls WHERE agent_id IS NOT NULL GROUP BY centre_id, agent_id, ts::DATE),
missed AS (
    SELECT call_id, centre_id, agent_id,
        (SELECT count(*) FROM calls AS c WHERE c.centre_id = m.centre_id AND c.call_id <> m.call_id
            AND c.direction = 'in' AND c.ts <= m.ts AND m.ts < c.answered) AS waiting,
        (SELECT count(DISTINCT agent_id) FROM shifts AS s
            WHERE s.centre_id = m.centre_id AND m.ts BETWEEN s.began AND s.ended) AS on_duty,
        (SELECT count(DISTINCT agent_id) FROM calls AS c
            WHERE c.centre_id = m.centre_id AND c.answered <= m.ts AND m.ts < c.ended) AS talking,
        EXISTS (FROM calls AS c WHERE c.agent_id = m.agent_id AND c.answered <= m.ts AND m.ts < c.ended) AS is_busy
    FROM calls AS m WHERE direction = 'in' AND is_missed)
SELECT * EXCLUDE (is_busy),
    CASE WHEN is_busy THEN 'agent_busy' WHEN agent_id IS NOT NULL THEN 'agent_free' WHEN on_duty = 0 THEN 'unstaffed'
        WHEN talking = on_duty THEN 'all_busy' ELSE 'unrouted' END AS cause
FROM missed

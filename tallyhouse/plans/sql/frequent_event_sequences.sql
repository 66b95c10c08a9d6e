WITH RECURSIVE timed AS (
    SELECT DISTINCT event_id, shopper_id, event_ts, event_kind
    FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL AND event_kind IS NOT NULL
), starts AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER history + INTERVAL 30 MINUTE, true) AS is_start
    FROM timed WINDOW history AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (ORDER BY shopper_id, event_ts, event_id) AS session_no
    FROM starts
), sessions AS (
    SELECT list(event_kind ORDER BY event_ts, event_id) AS events FROM numbered GROUP BY session_no
), contained(kinds, rest) AS (
    -- One row per frequent sequence and session, with the events after its earliest occurrence.
    SELECT []::VARCHAR[], events FROM sessions
    UNION ALL
    SELECT list_append(kinds, kind), rest[list_position(rest, kind) + 1:]
    FROM (SELECT *, unnest(list_distinct(rest)) AS kind FROM contained)
    QUALIFY 20 * count(*) OVER (PARTITION BY kinds, kind)
            >= greatest(20 * 50, (SELECT count(*) FROM sessions))
)
SELECT kinds, len(kinds)::INTEGER AS n_steps, count(*) AS n_sessions,
       count(*) / (SELECT count(*) FROM sessions) AS support
FROM contained
WHERE len(kinds) > 0
GROUP BY kinds

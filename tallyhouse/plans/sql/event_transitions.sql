WITH timed AS (
    SELECT DISTINCT * FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
), neighbours AS (
    SELECT event_kind,
           CASE WHEN event_ts <= lag(event_ts) OVER history + INTERVAL 30 MINUTE
                THEN lag(event_kind) OVER history END AS kind_before,
           coalesce(lead(event_ts) OVER history > event_ts + INTERVAL 30 MINUTE, true) AS is_last
    FROM timed WHERE event_kind IS NOT NULL
    WINDOW history AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
), moves(from_kind, to_kind) AS (
    SELECT kind_before, event_kind FROM neighbours
    UNION ALL SELECT event_kind, NULL FROM neighbours WHERE is_last
)
SELECT from_kind, to_kind, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_kind) AS transition_share
FROM moves
GROUP BY from_kind, to_kind

WITH timed AS (
    SELECT DISTINCT * FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
), starts AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER history + INTERVAL 30 MINUTE, true) AS is_start
    FROM timed WINDOW history AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, (sum(is_start::INT) OVER so_far)::BIGINT AS session_no
    FROM starts WINDOW so_far AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
)
SELECT shopper_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS n_events, count(*) FILTER (event_kind = 'purchase') AS n_purchases,
       first(event_kind ORDER BY event_ts, event_id) AS entry_kind,
       last(event_kind ORDER BY event_ts, event_id) AS exit_kind
FROM numbered
GROUP BY shopper_id, session_no

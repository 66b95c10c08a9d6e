WITH on_time AS (
    SELECT DISTINCT * FROM activity
    WHERE logged_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
), starts AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER history + INTERVAL 30 MINUTE, true) AS is_start
    FROM on_time WHERE shopper_id IS NOT NULL
    WINDOW history AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY shopper_id ORDER BY event_ts) AS session_no
    FROM starts
)
SELECT shopper_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_events
FROM numbered
GROUP BY shopper_id, session_no

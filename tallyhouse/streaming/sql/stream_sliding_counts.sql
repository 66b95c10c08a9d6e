WITH on_time AS (
    SELECT DISTINCT * FROM activity
    WHERE logged_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
), windowed AS (
    SELECT event_kind,
           time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM on_time
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_events,
       count(*) FILTER (event_kind = 'error') AS n_errors, n_errors / n_events AS error_share
FROM windowed
GROUP BY window_start

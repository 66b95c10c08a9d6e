WITH on_time AS (
    SELECT DISTINCT * FROM activity
    WHERE logged_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
)
SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       event_kind, count(*) AS n_events, coalesce(sum(dwell_ms), 0)::BIGINT AS total_dwell_ms
FROM on_time
GROUP BY window_start, event_kind

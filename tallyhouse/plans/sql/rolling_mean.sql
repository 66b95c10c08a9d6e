WITH timed AS (
    SELECT DISTINCT * FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_id, shopper_id, event_ts,
       count(dwell_ms) OVER span AS n_values, avg(dwell_ms) OVER span AS mean_dwell_ms
FROM timed
WINDOW span AS (
    PARTITION BY shopper_id ORDER BY event_ts
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)

WITH timed AS (
    SELECT DISTINCT event_id, event_kind, dwell_ms FROM activity WHERE dwell_ms IS NOT NULL
), quartiles AS (
    SELECT *, quantile_cont(dwell_ms::DOUBLE, 0.25) OVER kind AS q1,
           quantile_cont(dwell_ms::DOUBLE, 0.75) OVER kind AS q3
    FROM timed WINDOW kind AS (PARTITION BY event_kind)
)
SELECT event_id, event_kind, dwell_ms,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM quartiles
WHERE dwell_ms < low_fence OR dwell_ms > high_fence

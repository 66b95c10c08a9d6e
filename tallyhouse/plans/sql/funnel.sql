WITH timed AS (
    SELECT DISTINCT * FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
), viewed AS (
    SELECT * FROM timed WHERE event_kind = 'view'
), clicked AS (
    SELECT e.* FROM timed e SEMI JOIN viewed p
        ON p.shopper_id = e.shopper_id
        AND p.event_ts < e.event_ts AND p.event_ts >= e.event_ts - INTERVAL 6 HOUR
    WHERE e.event_kind = 'click'
), bought AS (
    SELECT e.* FROM timed e SEMI JOIN clicked p
        ON p.shopper_id = e.shopper_id
        AND p.event_ts < e.event_ts AND p.event_ts >= e.event_ts - INTERVAL 6 HOUR
    WHERE e.event_kind = 'purchase'
), steps(step_no, event_kind, n_shoppers) AS (
    SELECT 1, 'view', count(DISTINCT shopper_id) FROM viewed
    UNION ALL SELECT 2, 'click', count(DISTINCT shopper_id) FROM clicked
    UNION ALL SELECT 3, 'purchase', count(DISTINCT shopper_id) FROM bought
)
SELECT *, n_shoppers / nullif(lag(n_shoppers) OVER (ORDER BY step_no), 0) AS step_rate FROM steps

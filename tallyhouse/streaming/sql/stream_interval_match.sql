WITH on_time AS (
    SELECT DISTINCT * FROM activity
    WHERE logged_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
)
SELECT p.event_id AS purchase_event_id, c.event_id AS click_event_id, shopper_id, product_id,
       p.event_ts AS purchase_ts, c.event_ts AS click_ts
FROM on_time p JOIN on_time c USING (shopper_id, product_id)
WHERE p.event_kind = 'purchase' AND c.event_kind = 'click'
  AND c.event_ts < p.event_ts AND c.event_ts >= p.event_ts - INTERVAL 1 HOUR

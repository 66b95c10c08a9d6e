WITH timed AS (
    SELECT DISTINCT * FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT p.event_id, p.shopper_id, p.event_ts, count(c.event_id) AS n_clicks,
       count(*) FILTER (c.product_id = p.product_id) AS n_same_product,
       min(c.event_ts) AS first_click_ts, max(c.event_ts) AS last_click_ts
FROM timed p
LEFT JOIN (SELECT * FROM timed WHERE event_kind = 'click') c
    ON c.shopper_id = p.shopper_id
    AND c.event_ts >= p.event_ts - INTERVAL 1 HOUR AND c.event_ts < p.event_ts
WHERE p.event_kind = 'purchase'
GROUP BY p.event_id, p.shopper_id, p.event_ts

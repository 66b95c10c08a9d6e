WITH timed AS (
    SELECT DISTINCT * FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT p.event_id, p.shopper_id, p.event_ts,
       v.event_id AS view_event_id, v.event_ts AS view_ts, v.product_id AS view_product_id
FROM timed p
LEFT JOIN (SELECT * FROM timed WHERE event_kind = 'view') v
    ON v.shopper_id = p.shopper_id AND v.event_ts <= p.event_ts
WHERE p.event_kind = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_ts DESC, v.event_id DESC) = 1

SELECT shopper_id, product_id, event_id, event_ts, event_kind, dwell_ms
FROM activity
WHERE shopper_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shopper_id, product_id ORDER BY event_ts DESC NULLS LAST, event_id DESC) = 1

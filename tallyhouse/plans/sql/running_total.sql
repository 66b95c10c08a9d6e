SELECT purchase_id, shopper_id, placed_ts, row_number() OVER history AS purchase_no,
       (sum(coalesce(total_cents, 0)) OVER history)::BIGINT AS running_cents
FROM purchases
WHERE shopper_id IS NOT NULL
WINDOW history AS (PARTITION BY shopper_id ORDER BY placed_ts, purchase_id)

SELECT l.line_id, l.purchase_id, l.product_id, l.quantity, l.amount_cents,
       p.placed_ts::DATE AS placed_on, p.shopper_id, s.tier, c.province, g.category,
       CASE WHEN p.purchase_id IS NULL THEN 'no_purchase'
            WHEN g.product_id IS NULL THEN 'no_product'
            WHEN l.quantity IS NULL OR l.amount_cents IS NULL THEN 'no_amount'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT * FROM purchase_lines) l
LEFT JOIN purchases p ON p.purchase_id = l.purchase_id
LEFT JOIN shoppers s ON s.shopper_id = p.shopper_id
LEFT JOIN cities c ON c.city_id = p.city_id
LEFT JOIN products g ON g.product_id = l.product_id

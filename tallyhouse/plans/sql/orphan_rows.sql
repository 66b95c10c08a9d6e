SELECT 'line_without_purchase' AS check_name, line_id AS row_id, purchase_id AS sought_id
FROM purchase_lines ANTI JOIN purchases USING (purchase_id)
UNION
SELECT 'line_without_product', line_id, product_id
FROM purchase_lines ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
UNION
SELECT 'purchase_without_shopper', purchase_id, shopper_id
FROM purchases ANTI JOIN shoppers USING (shopper_id)
WHERE shopper_id IS NOT NULL
UNION
SELECT 'purchase_without_line', purchase_id, purchase_id
FROM purchases ANTI JOIN purchase_lines USING (purchase_id)

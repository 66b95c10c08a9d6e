WITH revenue AS (
    SELECT date_trunc('month', placed_ts)::DATE AS month_start, category, product_id,
           sum(amount_cents)::BIGINT AS revenue_cents
    FROM (SELECT DISTINCT * FROM purchase_lines WHERE amount_cents IS NOT NULL)
    JOIN purchases USING (purchase_id)
    JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT month_start, category,
       (row_number() OVER (
           PARTITION BY month_start, category ORDER BY revenue_cents DESC, product_id
       ))::INT AS rank_no,
       product_id, revenue_cents
FROM revenue
QUALIFY rank_no <= 5

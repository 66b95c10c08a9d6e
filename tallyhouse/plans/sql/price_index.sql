WITH sold AS (
    SELECT category, product_id, date_trunc('month', placed_ts)::DATE AS month_start,
           sum(quantity) AS q, sum(quantity * unit_cents) / sum(quantity) AS p
    FROM (SELECT DISTINCT * FROM purchase_lines WHERE quantity > 0 AND unit_cents > 0)
    JOIN purchases USING (purchase_id)
    JOIN products USING (product_id)
    GROUP BY ALL
), links AS (
    SELECT b.category, b.month_start, count(*) AS n_products,
           sqrt(sum(b.p * a.q) / sum(a.p * a.q) * sum(b.p * b.q) / sum(a.p * b.q)) AS month_factor
    FROM sold a JOIN sold b
        ON b.product_id = a.product_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY b.category, b.month_start
), calendar AS (
    SELECT category,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM sold GROUP BY category
)
SELECT c.category, c.month_start, coalesce(n_products, 0) AS n_products, month_factor,
       100 * product(coalesce(month_factor, 1))
           OVER (PARTITION BY c.category ORDER BY c.month_start) AS price_index
FROM calendar c LEFT JOIN links l
    ON l.category IS NOT DISTINCT FROM c.category AND l.month_start = c.month_start

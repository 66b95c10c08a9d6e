WITH revenue AS (
    SELECT product_id, sum(amount_cents)::BIGINT AS revenue_cents
    FROM (SELECT DISTINCT * FROM purchase_lines WHERE product_id IS NOT NULL)
    GROUP BY product_id HAVING revenue_cents > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no,
           sum(revenue_cents) OVER best_first AS so_far, sum(revenue_cents) OVER () AS total
    FROM revenue WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, rank_no, so_far / total AS cum_share,
       CASE WHEN so_far * 100 <= total * 80 THEN 'A'
            WHEN so_far * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

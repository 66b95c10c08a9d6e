SELECT bin_no::INT AS bin_no, count(*) AS n_purchases, min(total_cents) AS min_cents,
       max(total_cents) AS max_cents, sum(total_cents)::BIGINT AS sum_cents
FROM (
    SELECT total_cents, ntile(10) OVER (ORDER BY total_cents, purchase_id) AS bin_no
    FROM purchases WHERE total_cents IS NOT NULL
)
GROUP BY 1

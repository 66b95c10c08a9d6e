SELECT product_id, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM activity
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY rows_estimate * 200 >= n_total

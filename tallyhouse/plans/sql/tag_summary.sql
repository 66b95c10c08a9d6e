WITH tagged AS (
    SELECT DISTINCT product_id, lower(trim(raw, ' ')) AS tag
    FROM (SELECT product_id, unnest(tags) AS raw FROM products)
    WHERE trim(raw, ' ') <> ''
), sized AS (
    SELECT *, CASE WHEN carton.length_mm > 0 AND carton.width_mm > 0 AND carton.height_mm > 0
                   THEN carton.length_mm::DOUBLE * carton.width_mm * carton.height_mm / 1e6
              END AS litres
    FROM products
)
SELECT tag, count(*) AS n_products, avg(list_cents) AS mean_list_cents,
       count(litres) AS n_measured, avg(litres) AS mean_litres
FROM sized LEFT JOIN tagged USING (product_id)
GROUP BY tag

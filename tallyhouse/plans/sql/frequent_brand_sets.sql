WITH RECURSIVE basket_brands AS (
    SELECT DISTINCT purchase_id, lower(trim(brand, ' ')) AS brand
    FROM purchase_lines JOIN products USING (product_id)
    WHERE trim(brand, ' ') <> ''
), total AS (
    SELECT count(DISTINCT purchase_id) AS n FROM basket_brands
), holding(brands, purchase_id) AS (
    SELECT DISTINCT []::VARCHAR[], purchase_id FROM basket_brands
    UNION ALL
    SELECT list_append(brands, brand) AS grown, purchase_id
    FROM holding JOIN basket_brands USING (purchase_id)
    WHERE len(brands) = 0 OR brand > brands[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) * 200 >= greatest(1000, (SELECT n FROM total))
)
SELECT brands, len(brands)::INT AS set_size, count(*) AS n_baskets,
       count(*) / (SELECT n FROM total) AS support
FROM holding
WHERE len(brands) > 0
GROUP BY brands

WITH basket_brands AS (
    SELECT DISTINCT purchase_id, lower(trim(brand, ' ')) AS brand
    FROM purchase_lines JOIN products USING (product_id)
    WHERE trim(brand, ' ') <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS n_with,
           (SELECT count(DISTINCT purchase_id) FROM basket_brands) AS n_all
    FROM basket_brands
)
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS n_baskets,
       n_baskets / a.n_all AS support,
       n_baskets / a.n_with AS confidence_ab, n_baskets / b.n_with AS confidence_ba,
       support / ((a.n_with / a.n_all) * (b.n_with / a.n_all)) AS lift
FROM counted a JOIN counted b ON a.purchase_id = b.purchase_id AND a.brand < b.brand
GROUP BY a.brand, b.brand, a.n_with, b.n_with, a.n_all

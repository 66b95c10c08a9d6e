SELECT nullif(lower(trim(p.brand, ' ')), '') AS brand, count(*) AS n_products,
       count(*) / (SELECT count(*) FROM products) AS product_share,
       count(DISTINCT p.brand) AS n_spellings
FROM products p
GROUP BY 1

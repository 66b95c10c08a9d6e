WITH used AS (
    SELECT product_id, category, list_cents, count(*) AS n_reviews, sum(stars) AS stars,
           carton.length_mm::HUGEINT * carton.width_mm * carton.height_mm AS cubic_mm
    FROM products JOIN (SELECT DISTINCT * FROM reviews) USING (product_id)
    WHERE stars BETWEEN 1 AND 5 AND list_cents > 0
      AND carton.length_mm > 0 AND carton.width_mm > 0 AND carton.height_mm > 0
    GROUP BY ALL
)
SELECT product_id, category, list_cents, n_reviews, stars / n_reviews AS mean_stars,
       cubic_mm / 1000000 AS litres
FROM used own
WHERE NOT EXISTS (
    FROM used rival
    WHERE rival.category IS NOT DISTINCT FROM own.category
      AND rival.list_cents <= own.list_cents AND rival.cubic_mm <= own.cubic_mm
      AND rival.stars * own.n_reviews >= own.stars * rival.n_reviews
      AND (rival.list_cents < own.list_cents OR rival.cubic_mm < own.cubic_mm
           OR rival.stars * own.n_reviews > own.stars * rival.n_reviews)
)

WITH votes AS (
    SELECT product_id, stars FROM (SELECT DISTINCT * FROM reviews WHERE stars BETWEEN 1 AND 5)
    QUALIFY shopper_id IS NULL OR row_number() OVER (
        PARTITION BY product_id, shopper_id ORDER BY posted_ts DESC, review_id DESC) = 1
), with_prior AS (
    SELECT product_id, category, stars, avg(stars) OVER (PARTITION BY category) AS category_mean
    FROM votes JOIN products USING (product_id)
)
SELECT product_id, category, count(*) AS n_votes, avg(stars) AS mean_stars,
       (sum(stars) + 10 * category_mean) / (count(*) + 10) AS fair_stars
FROM with_prior
GROUP BY product_id, category, category_mean

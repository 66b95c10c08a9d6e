WITH points AS (
    SELECT category, discount_pct AS x, quantity AS y
    FROM (SELECT DISTINCT * FROM purchase_lines) JOIN products USING (product_id)
    WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 100
)
SELECT category, count(*) AS n_lines,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM points
GROUP BY category

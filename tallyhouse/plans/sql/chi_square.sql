WITH used AS (
    SELECT channel, payment FROM purchases WHERE channel IS NOT NULL AND payment IS NOT NULL
), sizes AS (
    SELECT count(*) AS n, count(DISTINCT channel) AS r, count(DISTINCT payment) AS c FROM used
), cells AS (
    SELECT coalesce(seen.n, 0) AS observed, a.n * b.n / (SELECT n FROM sizes) AS expected
    FROM (SELECT channel, count(*) AS n FROM used GROUP BY ALL) a
    CROSS JOIN (SELECT payment, count(*) AS n FROM used GROUP BY ALL) b
    LEFT JOIN (SELECT *, count(*) AS n FROM used GROUP BY ALL) seen USING (channel, payment)
), statistic AS (
    SELECT sum((observed - expected) ** 2 / expected) AS total FROM cells
)
SELECT n AS n_purchases, CASE WHEN least(r, c) >= 2 THEN total END AS chi2,
       CASE WHEN least(r, c) >= 2 THEN (r - 1) * (c - 1) ELSE 0 END AS dof,
       sqrt(chi2 / (n * (least(r, c) - 1))) AS cramers_v
FROM sizes, statistic

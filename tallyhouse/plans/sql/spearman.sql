WITH deliveries AS (
    SELECT distance_km AS x, epoch_us(delivered_ts) - epoch_us(placed_ts) AS y
    FROM purchases WHERE distance_km IS NOT NULL AND delivered_ts >= placed_ts
), ranks AS (
    SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS rx,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS ry
    FROM deliveries
)
SELECT count(*) AS n_pairs,
       CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS spearman_rho
FROM ranks

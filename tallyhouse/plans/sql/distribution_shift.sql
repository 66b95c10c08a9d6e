WITH sided AS (
    SELECT channel, total_cents, (placed_ts < DATE '2024-01-01')::INT AS early
    FROM purchases WHERE total_cents IS NOT NULL
), gaps AS (
    SELECT channel, total_cents,
           sum(early) OVER whole AS n_before, sum(1 - early) OVER whole AS n_after,
           abs(sum(early) OVER up_to * n_after - sum(1 - early) OVER up_to * n_before) AS gap
    FROM sided
    WINDOW whole AS (PARTITION BY channel), up_to AS (PARTITION BY channel ORDER BY total_cents)
)
SELECT channel, n_before::BIGINT AS n_before, n_after::BIGINT AS n_after,
       gap / nullif(n_before * n_after, 0) AS ks_distance,
       CASE WHEN n_before * n_after > 0 THEN total_cents END AS at_cents
FROM gaps
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY gap DESC, total_cents) = 1

WITH means AS (
    SELECT shopper_id, channel, test_arm, sum(total_cents)::DOUBLE / count(*) AS mean_cents
    FROM purchases JOIN shoppers USING (shopper_id)
    WHERE test_arm IN ('A', 'B') AND total_cents IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT channel, test_arm, count(*) OVER (PARTITION BY channel, mean_cents) AS n_tied,
           rank() OVER (PARTITION BY channel ORDER BY mean_cents) + (n_tied - 1) / 2 AS mid_rank
    FROM means
), sums AS (
    SELECT channel, count(*) AS n, count(*) FILTER (test_arm = 'B') AS n_b, n - n_b AS n_a,
           coalesce(sum(mid_rank) FILTER (test_arm = 'B'), 0) - n_b * (n_b + 1) / 2 AS u_stat,
           n_a * n_b / 12 * (n + 1 - sum(n_tied ** 2 - 1) / nullif(n * (n - 1), 0)) AS variance
    FROM ranked GROUP BY channel
)
SELECT channel, n_b, n_a, u_stat, u_stat / nullif(n_a * n_b, 0) AS superiority,
       (u_stat - n_a * n_b / 2) / sqrt(nullif(variance, 0)) AS z_stat
FROM sums

WITH ranked AS (
    SELECT tier, count(*) OVER (PARTITION BY income) AS n_tied,
           rank() OVER (ORDER BY income) + (n_tied - 1) / 2 AS mid_rank
    FROM shoppers WHERE tier IS NOT NULL AND income IS NOT NULL
), tiers AS (
    SELECT count(*) AS size, sum(mid_rank) AS rank_sum, sum(n_tied ** 2 - 1) AS ties
    FROM ranked GROUP BY tier
), sums AS (
    SELECT coalesce(sum(size), 0)::BIGINT AS n, count(*) AS n_groups,
           sum(rank_sum ** 2 / size) AS spread, 1 - sum(ties) / (n ** 3 - n) AS correction
    FROM tiers
)
SELECT n AS n_shoppers, n_groups,
       CASE WHEN n_groups > 1 AND correction > 0
            THEN (12 * spread / (n * (n + 1)) - 3 * (n + 1)) / correction END AS h_stat
FROM sums

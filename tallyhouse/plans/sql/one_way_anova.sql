WITH means AS (
    SELECT tier, income, avg(income) OVER (PARTITION BY tier) AS of_tier,
           avg(income) OVER () AS of_all
    FROM shoppers WHERE tier IS NOT NULL AND income IS NOT NULL
)
SELECT count(*) AS n_shoppers, count(DISTINCT tier) AS n_groups,
       coalesce(sum((of_tier - of_all) ** 2), 0) AS ss_between,
       coalesce(sum((income - of_tier) ** 2), 0) AS ss_within,
       CASE WHEN n_groups > 1 AND ss_within > 0
            THEN (ss_between / (n_groups - 1)) / (ss_within / (n_shoppers - n_groups))
       END AS f_stat,
       ss_between / nullif(ss_between + ss_within, 0) AS eta_squared
FROM means

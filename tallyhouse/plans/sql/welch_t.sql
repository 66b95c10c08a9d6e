WITH channels AS (
    SELECT channel, count(*) AS n, avg(total_cents) AS mean, var_samp(total_cents) / count(*) AS u
    FROM purchases WHERE channel IS NOT NULL AND total_cents IS NOT NULL
    GROUP BY channel
)
SELECT a.channel AS channel_a, b.channel AS channel_b, a.n AS n_a, b.n AS n_b,
       a.mean AS mean_a, b.mean AS mean_b,
       CASE WHEN a.u + b.u > 0 THEN (a.mean - b.mean) / sqrt(a.u + b.u) END AS t_stat,
       CASE WHEN a.u + b.u > 0
            THEN (a.u + b.u) ** 2 / (a.u ** 2 / (a.n - 1) + b.u ** 2 / (b.n - 1)) END AS dof
FROM channels a JOIN channels b ON a.channel < b.channel

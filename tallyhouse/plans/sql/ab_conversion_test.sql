WITH subjects AS (
    SELECT test_arm, (EXISTS (
               SELECT 1 FROM activity a
               WHERE a.shopper_id = s.shopper_id AND a.event_kind = 'purchase'
           ))::INT AS converted
    FROM shoppers s WHERE test_arm IN ('A', 'B')
), arms AS (
    SELECT count(*) FILTER (test_arm = 'A') AS n_a, count(*) FILTER (test_arm = 'B') AS n_b,
           avg(converted) FILTER (test_arm = 'A') AS rate_a,
           avg(converted) FILTER (test_arm = 'B') AS rate_b, avg(converted) AS p,
           1.96 * sqrt(rate_a * (1 - rate_a) / n_a + rate_b * (1 - rate_b) / n_b) AS margin
    FROM subjects
)
SELECT n_a, n_b, rate_a, rate_b,
       rate_b - rate_a - margin AS diff_low, rate_b - rate_a + margin AS diff_high,
       CASE WHEN p > 0 AND p < 1
            THEN (rate_b - rate_a) / sqrt(p * (1 - p) * (1 / n_a + 1 / n_b)) END AS z_stat
FROM arms

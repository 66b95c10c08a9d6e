-- The exact counts. The estimates equal them while no day has more than 16,384 shoppers.
WITH visits AS (
    SELECT DISTINCT logged_ts::DATE AS day, shopper_id FROM activity WHERE shopper_id IS NOT NULL
), days AS (
    SELECT day, list(shopper_id) AS shoppers FROM visits GROUP BY day
)
SELECT a.day, (b.day - a.day)::INTEGER AS lag_days,
       len(a.shoppers) AS n_first, len(b.shoppers) AS n_later,
       len(list_intersect(a.shoppers, b.shoppers)) AS n_shared,
       0::DOUBLE AS shared_error, n_shared / n_first AS return_share
FROM days a JOIN days b ON b.day - a.day BETWEEN 1 AND 28

WITH spending AS (
    SELECT channel, sum(total_cents)::DOUBLE AS cents
    FROM purchases
    WHERE shopper_id IS NOT NULL AND outcome IS DISTINCT FROM 'cancelled' AND total_cents > 0
    GROUP BY channel, shopper_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY cents DESC) AS place,
           count(*) OVER (PARTITION BY channel) AS n_shoppers
    FROM spending
)
SELECT channel, n_shoppers,
       (n_shoppers + 1 - 2 * sum(place * cents) / sum(cents)) / n_shoppers AS gini,
       sum(cents * least(1, greatest(0, n_shoppers / 10 - place + 1))) / sum(cents)
           AS top_tenth_share
FROM ranked
GROUP BY channel, n_shoppers

WITH calendar AS (
    SELECT unnest(generate_series(min(placed_ts::DATE), max(placed_ts::DATE), INTERVAL 1 DAY))::DATE
               AS placed_on
    FROM purchases
), daily AS (
    SELECT placed_on, count(purchase_id) AS n
    FROM calendar LEFT JOIN purchases ON placed_ts::DATE = placed_on
    GROUP BY placed_on
), compared AS (
    SELECT d.placed_on, d.n AS n_purchases, median(other.n::DOUBLE) AS n_usual
    FROM daily d JOIN daily other ON abs(other.placed_on - d.placed_on) IN (0, 7, 14, 21, 28)
    GROUP BY d.placed_on, d.n
)
SELECT *, 2 * (sqrt(n_purchases) - sqrt(n_usual)) AS score FROM compared WHERE abs(score) > 4

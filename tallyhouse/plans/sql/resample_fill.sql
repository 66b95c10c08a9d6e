WITH calendar AS (
    SELECT unnest(generate_series(min(placed_ts::DATE), max(placed_ts::DATE), INTERVAL 1 DAY))::DATE
               AS placed_on
    FROM purchases
)
SELECT cities.city_id, placed_on, count(purchase_id) AS n_purchases,
       coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents
FROM cities CROSS JOIN calendar
LEFT JOIN purchases ON purchases.city_id = cities.city_id AND placed_ts::DATE = placed_on
GROUP BY ALL

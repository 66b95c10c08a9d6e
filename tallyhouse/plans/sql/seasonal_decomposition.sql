WITH calendar AS (
    SELECT unnest(generate_series(min(placed_ts::DATE), max(placed_ts::DATE), INTERVAL 1 DAY))::DATE
               AS placed_on
    FROM purchases
), daily AS (
    SELECT c.city_id, placed_on, dayofweek(placed_on) AS weekday, count(purchase_id) AS n_purchases
    FROM (SELECT DISTINCT city_id FROM purchases WHERE city_id IS NOT NULL) c CROSS JOIN calendar
    LEFT JOIN purchases p ON p.city_id = c.city_id AND placed_ts::DATE = placed_on
    GROUP BY ALL
), trends AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(n_purchases) OVER week END AS trend
    FROM daily
    WINDOW week AS (
        PARTITION BY city_id ORDER BY placed_on ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), effects AS (
    SELECT city_id, weekday, avg(n_purchases - trend) AS effect FROM trends GROUP BY ALL
), centred AS (
    SELECT city_id, weekday,
           CASE WHEN count(effect) OVER city = 7 THEN effect - avg(effect) OVER city END AS seasonal
    FROM effects WINDOW city AS (PARTITION BY city_id)
)
SELECT city_id, placed_on, n_purchases, trend, seasonal, n_purchases - trend - seasonal AS remainder
FROM trends JOIN centred USING (city_id, weekday)

WITH made AS (
    SELECT * FROM purchases WHERE outcome IS DISTINCT FROM 'cancelled'
), buying AS (
    SELECT shopper_id, count(*) AS n, sum(total_cents) AS cents, max(placed_ts) AS last_purchase_ts
    FROM made GROUP BY ALL
), channels AS (
    SELECT shopper_id, channel AS main_channel FROM made WHERE channel IS NOT NULL
    GROUP BY shopper_id, channel
    QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY count(*) DESC, channel) = 1
), browsing AS (
    SELECT shopper_id, count(DISTINCT event_id) AS n, count(DISTINCT event_ts::DATE) AS n_days
    FROM activity GROUP BY ALL
), rating AS (
    SELECT shopper_id, count(*) AS n, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY ALL
)
SELECT shopper_id, tier, coalesce(buying.n, 0) AS n_purchases,
       coalesce(cents, 0)::BIGINT AS spend_cents, last_purchase_ts, main_channel,
       coalesce(browsing.n, 0) AS n_events, coalesce(n_days, 0) AS n_active_days,
       coalesce(rating.n, 0) AS n_reviews, mean_stars
FROM shoppers
LEFT JOIN buying USING (shopper_id)
LEFT JOIN channels USING (shopper_id)
LEFT JOIN browsing USING (shopper_id)
LEFT JOIN rating USING (shopper_id)

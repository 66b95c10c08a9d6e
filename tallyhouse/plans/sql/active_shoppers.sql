WITH visits AS (
    SELECT DISTINCT shopper_id, event_ts::DATE AS day,
           min(event_ts::DATE) OVER (PARTITION BY shopper_id) AS first_day
    FROM activity WHERE shopper_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_date, count(*) FILTER (day = event_date) AS n_day,
       count(DISTINCT shopper_id) FILTER (day > event_date - 7) AS n_week,
       count(DISTINCT shopper_id) AS n_month, count(*) FILTER (first_day = event_date) AS n_new,
       n_day / n_month AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM visits)
JOIN visits ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date

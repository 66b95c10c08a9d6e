WITH standing AS (
    SELECT *, date_trunc('hour', measured_ts) AS hour_ts
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_ts ORDER BY received_ts DESC, reading_id DESC) = 1
), station_days AS (
    SELECT city_id, station_id, hour_ts::DATE AS day, avg(pm25) AS pm25
    FROM standing WHERE isfinite(pm25) AND pm25 <> -999
    GROUP BY ALL HAVING count(*) >= 20
), city_days AS (
    SELECT city_id, day, avg(pm25) AS pm25 FROM station_days GROUP BY ALL
)
SELECT city_id, city_name, count(*) AS n_days, avg(pm25) AS mean_pm25, max(pm25) AS worst_pm25,
       count(*) FILTER (pm25 > 75 + 1e-9) AS n_days_over,
       (rank() OVER (ORDER BY n_days_over DESC))::INT AS city_rank
FROM city_days JOIN cities USING (city_id)
GROUP BY city_id, city_name

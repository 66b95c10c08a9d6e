WITH standing AS (
    SELECT *, date_trunc('hour', measured_ts) AS hour_ts
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_ts ORDER BY received_ts DESC, reading_id DESC) = 1
)
SELECT station_id, hour_ts, reading_id, pm25, city_name
FROM standing LEFT JOIN cities USING (city_id)
WHERE isfinite(pm25) AND pm25 > 75

WITH standing AS (
    SELECT *, date_trunc('hour', measured_ts) AS hour_ts
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_ts ORDER BY received_ts DESC, reading_id DESC) = 1
), observed AS (
    SELECT station_id, hour_ts, pm25 FROM standing WHERE isfinite(pm25) AND pm25 <> -999
)
SELECT station_id, hour_ts, pm25,
       list_reduce(history, lambda level, v: 0.2 * v + 0.8 * level) AS pm25_smooth
FROM (SELECT *, list(pm25) OVER (PARTITION BY station_id ORDER BY hour_ts) AS history FROM observed)

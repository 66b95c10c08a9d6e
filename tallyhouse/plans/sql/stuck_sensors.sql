WITH standing AS (
    SELECT *, date_trunc('hour', measured_ts) AS hour_ts
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_ts ORDER BY received_ts DESC, reading_id DESC) = 1
), observed AS (
    SELECT station_id, hour_ts, pm25 FROM standing WHERE isfinite(pm25) AND pm25 <> -999
), starts AS (
    SELECT *, lag((hour_ts + INTERVAL 1 HOUR, pm25)) OVER (PARTITION BY station_id ORDER BY hour_ts)
                  IS DISTINCT FROM (hour_ts, pm25) AS is_start
    FROM observed
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY station_id ORDER BY hour_ts) AS run FROM starts
)
SELECT station_id, min(hour_ts) AS start_ts, count(*)::INT AS n_hours, min(pm25) AS pm25
FROM numbered
GROUP BY station_id, run
HAVING count(*) >= 6

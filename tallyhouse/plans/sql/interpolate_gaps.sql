WITH standing AS (
    SELECT *, date_trunc('hour', measured_ts) AS hour_ts
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_ts ORDER BY received_ts DESC, reading_id DESC) = 1
), observed AS (
    SELECT station_id, hour_ts, pm25 FROM standing WHERE isfinite(pm25) AND pm25 <> -999
), hours AS (
    SELECT station_id,
           unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM observed GROUP BY station_id
)
SELECT h.station_id, h.hour_ts, a.pm25 AS pm25_carried,
       a.pm25 + (b.pm25 - a.pm25) * date_diff('hour', a.hour_ts, h.hour_ts)
           / greatest(date_diff('hour', a.hour_ts, b.hour_ts), 1) AS pm25_linear,
       greatest(date_diff('hour', a.hour_ts, b.hour_ts) - 1, 0)::INT AS gap_hours
FROM hours h
ASOF JOIN observed a ON a.station_id = h.station_id AND a.hour_ts <= h.hour_ts
ASOF JOIN observed b ON b.station_id = h.station_id AND b.hour_ts >= h.hour_ts

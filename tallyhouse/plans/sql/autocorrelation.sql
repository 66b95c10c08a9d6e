WITH standing AS (
    SELECT *, date_trunc('hour', measured_ts) AS hour_ts
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_ts ORDER BY received_ts DESC, reading_id DESC) = 1
), observed AS (
    SELECT station_id, hour_ts, pm25 FROM standing WHERE isfinite(pm25) AND pm25 <> -999
)
SELECT a.station_id, lag_hours, count(b.pm25) AS n_pairs,
       CASE WHEN count(DISTINCT b.pm25) > 1 AND count(DISTINCT a.pm25) FILTER (b.pm25 NOT NULL) > 1
            THEN corr(a.pm25, b.pm25) END AS pearson_r
FROM (SELECT *, unnest(range(1, 25))::INT AS lag_hours FROM observed) a
LEFT JOIN observed b ON b.station_id = a.station_id AND b.hour_ts = a.hour_ts + to_hours(lag_hours)
GROUP BY a.station_id, lag_hours

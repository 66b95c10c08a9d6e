WITH versions AS (
    SELECT *, date_trunc('hour', measured_ts) AS hour_ts,
           count(*) OVER (PARTITION BY station_id, hour_ts) AS n_versions,
           [temp_c, humidity, wind, pm25, pm10, no2] AS raw,
           list_transform(raw, lambda v: CASE WHEN isfinite(v) AND v <> -999 THEN v END) AS clean
    FROM (SELECT DISTINCT * FROM readings)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour_ts ORDER BY received_ts DESC, reading_id DESC) = 1
)
SELECT station_id, hour_ts, reading_id, city_id, clean[1] AS temp_c, clean[2] AS humidity,
       clean[3] AS wind, clean[4] AS pm25, clean[5] AS pm10, clean[6] AS no2,
       (list_count(raw) - list_count(clean))::INT AS n_bad_values, n_versions
FROM versions

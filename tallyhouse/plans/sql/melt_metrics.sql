WITH melted AS (
    SELECT station_id, metric, CASE WHEN isfinite(raw) AND raw <> -999 THEN raw END AS value
    FROM (SELECT DISTINCT * FROM readings)
    UNPIVOT INCLUDE NULLS (raw FOR metric IN (temp_c, humidity, wind, pm25, pm10, no2))
)
SELECT station_id, metric, count(value) AS n_values, count(*) - count(value) AS n_missing,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM melted
GROUP BY station_id, metric

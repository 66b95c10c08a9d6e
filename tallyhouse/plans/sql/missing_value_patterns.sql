WITH gaps AS (
    SELECT list_filter(
               ['temp_c', 'humidity', 'wind', 'pm25', 'pm10', 'no2'],
               lambda name, i: NOT coalesce(isfinite(raw[i]) AND raw[i] <> -999, false)
           ) AS missing_metrics
    FROM (
        SELECT DISTINCT reading_id, [temp_c, humidity, wind, pm25, pm10, no2] AS raw FROM readings
    )
)
SELECT missing_metrics, count(*) AS n_readings,
       count(*) / (SELECT count(*) FROM gaps) AS reading_share
FROM gaps
GROUP BY missing_metrics

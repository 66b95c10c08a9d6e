WITH metrics(metric) AS (
    VALUES ('temp_c'), ('humidity'), ('wind'), ('pm25'), ('pm10'), ('no2')
), melted AS (
    SELECT reading_id, metric, value
    FROM (SELECT DISTINCT * FROM readings)
    UNPIVOT (value FOR metric IN (temp_c, humidity, wind, pm25, pm10, no2))
    WHERE isfinite(value) AND value <> -999
), cells AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_pairs,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS pearson_r
    FROM melted a JOIN melted b USING (reading_id)
    GROUP BY a.metric, b.metric
)
SELECT metric_a, metric_b, coalesce(n_pairs, 0) AS n_pairs, pearson_r
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM metrics a, metrics b)
LEFT JOIN cells USING (metric_a, metric_b)

WITH centred AS (
    SELECT event_kind, dwell_ms, dwell_ms - avg(dwell_ms) OVER (PARTITION BY event_kind) AS d
    FROM (SELECT DISTINCT * FROM activity WHERE dwell_ms IS NOT NULL)
)
SELECT event_kind, count(*) AS n_values, avg(dwell_ms) AS mean_ms, stddev_samp(dwell_ms) AS sd_ms,
       min(dwell_ms) AS min_ms, median(dwell_ms::DOUBLE) AS median_ms, max(dwell_ms) AS max_ms,
       CASE WHEN min_ms < max_ms THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
       CASE WHEN min_ms < max_ms THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis
FROM centred
GROUP BY event_kind

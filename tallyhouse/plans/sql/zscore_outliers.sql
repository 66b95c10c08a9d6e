WITH valid AS (
    SELECT DISTINCT reading_id, station_id, pm25 FROM readings WHERE isfinite(pm25) AND pm25 <> -999
), stations AS (
    SELECT station_id, avg(pm25) AS mean, stddev_samp(pm25) AS sd
    FROM valid GROUP BY station_id HAVING min(pm25) < max(pm25)
)
SELECT reading_id, station_id, pm25, (pm25 - mean) / sd AS z_score
FROM valid JOIN stations USING (station_id)
WHERE abs(z_score) > 3

WITH RECURSIVE valid AS (
    SELECT DISTINCT reading_id, station_id, pm25 FROM readings WHERE isfinite(pm25) AND pm25 <> -999
), passes(station_id, n_all, n_passes, kept) AS (
    SELECT station_id, count(*), 0, list(pm25) FROM valid GROUP BY station_id
    UNION ALL
    SELECT station_id, n_all, n_passes + 1,
           list_filter(kept, lambda v: abs(v - mean) <= 3 * sd + 1e-9) AS near
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS sd FROM passes)
    WHERE len(kept) > 1 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * sd + 1e-9
)
SELECT station_id, len(kept) AS n_kept, n_all - len(kept) AS n_removed, n_passes AS n_rounds,
       list_avg(kept) AS mean_pm25, list_stddev_samp(kept) AS sd_pm25
FROM passes
QUALIFY n_passes = max(n_passes) OVER (PARTITION BY station_id)

WITH signs AS (
    SELECT DISTINCT station_id, measured_ts AS last_seen_ts
    FROM readings WHERE received_ts BETWEEN measured_ts AND measured_ts + INTERVAL 10 MINUTE
), gaps AS (
    SELECT *, lead(last_seen_ts) OVER (PARTITION BY station_id ORDER BY last_seen_ts) AS resumed_ts,
           coalesce(resumed_ts, max(last_seen_ts) OVER ()) AS until_ts
    FROM signs
)
SELECT station_id, last_seen_ts, resumed_ts,
       (epoch_us(until_ts) - epoch_us(last_seen_ts)) / 3600000000 AS silent_hours
FROM gaps
WHERE until_ts > last_seen_ts + INTERVAL 3 HOUR

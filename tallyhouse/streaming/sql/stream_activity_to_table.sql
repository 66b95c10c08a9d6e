SELECT DISTINCT event_id, shopper_id, event_ts, event_kind, product_id,
       logged_ts::DATE AS logged_on,
       CASE WHEN event_ts IS NULL THEN 'no_time' WHEN event_kind IS NULL THEN 'no_kind'
            WHEN event_ts > logged_ts THEN 'future'
            WHEN logged_ts > event_ts + INTERVAL 10 MINUTE THEN 'late' ELSE 'ok' END AS verdict
FROM activity

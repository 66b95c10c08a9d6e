SELECT event_ts::DATE AS event_date, event_kind, count(*) AS n_events,
       count(DISTINCT shopper_id) AS n_shoppers,
       coalesce(sum(dwell_ms), 0)::BIGINT AS total_dwell_ms,
       count(*) FILTER (logged_ts::DATE > event_ts::DATE) AS n_late
FROM (SELECT DISTINCT * FROM activity WHERE event_ts IS NOT NULL)
GROUP BY 1, 2

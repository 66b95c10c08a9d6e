WITH integers AS (
    UNPIVOT (
        SELECT {'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
                'low': min(COLUMNS(*))::BIGINT, 'high': max(COLUMNS(*))::BIGINT}
        FROM (SELECT event_id, shopper_id, product_id, dwell_ms FROM activity)
    ) ON COLUMNS(*) INTO NAME column_name VALUE s
), times AS (
    UNPIVOT (
        SELECT {'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
                'low': min(COLUMNS(*)), 'high': max(COLUMNS(*))}
        FROM (SELECT event_ts, logged_ts FROM activity)
    ) ON COLUMNS(*) INTO NAME column_name VALUE s
), texts AS (
    UNPIVOT (
        SELECT {'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
                'longest': max(length(COLUMNS(*)))}
        FROM (SELECT event_kind, props FROM activity)
    ) ON COLUMNS(*) INTO NAME column_name VALUE s
), profile AS (
    SELECT column_name, s.filled AS n_filled, s.different AS n_distinct,
           s.low AS min_value, s.high AS max_value
    FROM integers
    UNION ALL BY NAME
    SELECT column_name, s.filled AS n_filled, s.different AS n_distinct,
           s.low AS min_ts, s.high AS max_ts
    FROM times
    UNION ALL BY NAME
    SELECT column_name, s.filled AS n_filled, s.different AS n_distinct,
           s.longest::INT AS max_length
    FROM texts
)
SELECT column_name, (SELECT count(*) FROM activity) - n_filled AS n_null, * EXCLUDE (column_name)
FROM profile

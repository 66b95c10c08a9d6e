WITH on_time AS (
    SELECT DISTINCT * FROM activity
    WHERE logged_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
), chains AS (
    SELECT shopper_id, event_kind,
           list_reduce(
               list([{'ts': event_ts, 'id': event_id}] ORDER BY event_ts, event_id),
               lambda kept, candidate:
                   CASE WHEN candidate[1].ts > kept[-1].ts + INTERVAL 10 MINUTE
                        THEN kept || candidate ELSE kept END
           ) AS chain
    FROM on_time WHERE shopper_id IS NOT NULL AND event_kind IS NOT NULL
    GROUP BY shopper_id, event_kind
)
SELECT link.id AS event_id, shopper_id, event_kind, link.ts AS event_ts
FROM (SELECT shopper_id, event_kind, unnest(chain) AS link FROM chains)

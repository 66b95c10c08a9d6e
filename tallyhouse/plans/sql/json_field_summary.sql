WITH parsed AS (
    SELECT DISTINCT event_id, event_kind,
           CASE WHEN json_valid(props) THEN
               CASE WHEN json_type(props) = 'OBJECT' THEN props END
           END AS object
    FROM activity
), members AS (
    SELECT event_id,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(member.value::VARCHAR AS INT) END AS k
    FROM parsed, json_each(object) member
    WHERE member.key = 'k'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY member.id DESC) = 1
)
SELECT event_kind, count(*) AS n_events, count(*) - count(object) AS n_unreadable,
       count(k) AS n_with_k, avg(k) AS mean_k, max(k) AS max_k
FROM parsed LEFT JOIN members USING (event_id)
GROUP BY event_kind

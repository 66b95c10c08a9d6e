WITH views AS (
    SELECT DISTINCT event_id, shopper_id, event_ts, product_id
    FROM activity
    WHERE event_kind = 'view'
      AND shopper_id IS NOT NULL AND event_ts IS NOT NULL AND product_id IS NOT NULL
), moves AS (
    SELECT lag(product_id) OVER history AS a, product_id AS b
    FROM views WINDOW history AS (PARTITION BY shopper_id ORDER BY event_ts, event_id)
    QUALIFY a <> b AND event_ts <= lag(event_ts) OVER history + INTERVAL 30 MINUTE
), links AS (
    SELECT a, b FROM moves UNION SELECT b, a FROM moves
), neighbours AS (
    SELECT a AS product_id, count(*) AS n FROM links GROUP BY a
), triangles AS (
    SELECT one.a AS product_id, count(*) AS closed
    FROM links one
    JOIN links other ON other.a = one.a AND other.b > one.b
    JOIN links third ON third.a = one.b AND third.b = other.b
    GROUP BY one.a
)
SELECT product_id, coalesce(n, 0) AS n_neighbours, coalesce(closed, 0) AS n_triangles,
       2 * n_triangles / nullif(n * (n - 1), 0) AS clustering
FROM (SELECT DISTINCT product_id FROM views)
LEFT JOIN neighbours USING (product_id)
LEFT JOIN triangles USING (product_id)

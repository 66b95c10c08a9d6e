WITH waits AS (
    SELECT channel AS first_channel, lead(placed_ts) OVER history IS NOT NULL AS came_back,
           (coalesce(lead(placed_ts) OVER history, (SELECT max(placed_ts) FROM purchases))::DATE
               - placed_ts::DATE)::INT AS days
    FROM purchases WHERE shopper_id IS NOT NULL AND outcome IS DISTINCT FROM 'cancelled'
    WINDOW history AS (PARTITION BY shopper_id ORDER BY placed_ts, purchase_id)
    QUALIFY row_number() OVER history = 1
), steps AS (
    SELECT d.first_channel, d.days AS days_since, count(*) AS n_at_risk,
           count(*) FILTER (w.came_back AND w.days = d.days) AS n_came_back
    FROM (SELECT DISTINCT first_channel, days FROM waits WHERE came_back) d
    JOIN waits w ON w.first_channel IS NOT DISTINCT FROM d.first_channel AND w.days >= d.days
    GROUP BY d.first_channel, d.days
)
SELECT *, product(1 - n_came_back / n_at_risk) OVER so_far AS waiting_share
FROM steps
WINDOW so_far AS (PARTITION BY first_channel ORDER BY days_since)

WITH measures AS (
    SELECT shopper_id, max(placed_ts)::DATE AS last_purchase_on, count(*) AS n_purchases,
           coalesce(sum(total_cents), 0)::BIGINT AS spend_cents
    FROM purchases WHERE shopper_id IS NOT NULL AND outcome IS DISTINCT FROM 'cancelled'
    GROUP BY shopper_id
)
SELECT *, (ntile(5) OVER (ORDER BY last_purchase_on, shopper_id))::INT AS r_score,
       (ntile(5) OVER (ORDER BY n_purchases, shopper_id))::INT AS f_score,
       (ntile(5) OVER (ORDER BY spend_cents, shopper_id))::INT AS m_score
FROM measures

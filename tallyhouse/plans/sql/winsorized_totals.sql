SELECT purchase_id, channel, total_cents,
       CASE WHEN total_cents IS NOT NULL THEN least(
           greatest(total_cents, quantile_cont(total_cents::DOUBLE, 0.01) OVER same_channel),
           quantile_cont(total_cents::DOUBLE, 0.99) OVER same_channel)
       END AS winsorized_cents
FROM purchases
WINDOW same_channel AS (PARTITION BY channel)

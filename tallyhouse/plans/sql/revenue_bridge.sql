WITH monthly AS (
    SELECT shopper_id, date_trunc('month', placed_ts)::DATE AS month_start,
           sum(total_cents) AS cents, min(month_start) OVER (PARTITION BY shopper_id) AS first_month
    FROM purchases
    WHERE shopper_id IS NOT NULL AND outcome IS DISTINCT FROM 'cancelled' AND total_cents > 0
    GROUP BY shopper_id, month_start
), carried AS (
    SELECT shopper_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, cents AS earlier
    FROM monthly
)
SELECT month_start, coalesce(sum(earlier), 0)::BIGINT AS opening_cents,
       sum(if(month_start = first_month, cents, 0))::BIGINT AS new_cents,
       sum(if(month_start > first_month AND earlier IS NULL, cents, 0))::BIGINT AS revived_cents,
       sum(if(cents > earlier, cents - earlier, 0))::BIGINT AS grown_cents,
       sum(if(cents < earlier, earlier - cents, 0))::BIGINT AS shrunk_cents,
       sum(if(cents IS NULL, earlier, 0))::BIGINT AS lost_cents,
       coalesce(sum(cents), 0)::BIGINT AS closing_cents
FROM monthly FULL JOIN carried USING (shopper_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM monthly)
GROUP BY month_start

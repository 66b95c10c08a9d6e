WITH dated AS (
    SELECT date_trunc('month', placed_ts)::DATE AS month_start, total_cents FROM purchases
), calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated
), monthly AS (
    SELECT month_start, coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents
    FROM calendar LEFT JOIN dated USING (month_start)
    GROUP BY month_start
)
SELECT month_start, revenue_cents,
       lag(revenue_cents, 1) OVER (ORDER BY month_start) AS prev_month_cents,
       lag(revenue_cents, 12) OVER (ORDER BY month_start) AS prev_year_cents,
       (revenue_cents - prev_month_cents) / nullif(prev_month_cents, 0) AS month_change,
       (revenue_cents - prev_year_cents) / nullif(prev_year_cents, 0) AS year_change
FROM monthly

WITH dated AS (
    SELECT shopper_id, date_trunc('month', placed_ts)::DATE AS month_start,
           date_trunc('month', min(placed_ts) OVER (PARTITION BY shopper_id))::DATE AS cohort_month
    FROM purchases WHERE shopper_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT shopper_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT shopper_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

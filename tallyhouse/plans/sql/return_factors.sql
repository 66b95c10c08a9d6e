WITH melted AS (
    SELECT factor, level, outcome
    FROM (
        SELECT outcome, channel, payment, city_id::VARCHAR AS city, dayname(placed_ts) AS weekday,
               length(abs(total_cents)::VARCHAR)::VARCHAR AS digits_of_total
        FROM purchases WHERE outcome IN ('returned', 'completed')
    ) UNPIVOT INCLUDE NULLS (level FOR factor IN (channel, payment, city, weekday, digits_of_total))
), chances AS (
    SELECT factor, level,
           count(*) OVER (PARTITION BY factor, outcome) / count(*) OVER (PARTITION BY factor)
               AS overall,
           count(*) OVER (PARTITION BY factor, level, outcome)
               / count(*) OVER (PARTITION BY factor, level) AS given_level
    FROM melted
)
SELECT factor, count(DISTINCT [level]) AS n_levels, avg(log2(given_level / overall)) AS mutual_bits,
       mutual_bits / nullif(avg(-log2(overall)), 0) AS explained_share
FROM chances
GROUP BY factor

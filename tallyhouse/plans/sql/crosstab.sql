SELECT channel,
       count(*) FILTER (outcome = 'completed') AS n_completed,
       count(*) FILTER (outcome = 'returned') AS n_returned,
       count(*) FILTER (outcome = 'cancelled') AS n_cancelled,
       count(*) FILTER (outcome = 'open') AS n_open,
       count(*) - n_completed - n_returned - n_cancelled - n_open AS n_other,
       count(*) AS n_total
FROM purchases
GROUP BY channel

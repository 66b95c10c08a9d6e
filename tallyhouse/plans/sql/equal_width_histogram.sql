WITH amounts AS (
    SELECT DISTINCT line_id, amount_cents::HUGEINT AS v
    FROM purchase_lines WHERE amount_cents IS NOT NULL
), bins AS (
    SELECT unnest(range(1, 21))::INT AS bin_no, lo, hi
    FROM (SELECT min(v) AS lo, max(v) AS hi FROM amounts HAVING count(*) > 0)
)
SELECT bin_no, lo + (bin_no - 1) * (hi - lo) / 20 AS lower_edge,
       lo + bin_no * (hi - lo) / 20 AS upper_edge, count(v) AS n_lines
FROM bins
LEFT JOIN amounts ON bin_no = CASE WHEN v = hi THEN 20 ELSE 1 + 20 * (v - lo) // (hi - lo) END
GROUP BY bin_no, lo, hi

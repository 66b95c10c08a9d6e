SELECT purchase_id, line_no, count(*) AS n_rows, count(DISTINCT line) AS n_variants,
       count(DISTINCT line) > 1 AS is_conflict, min(line_id) AS first_line_id
FROM purchase_lines line
GROUP BY purchase_id, line_no
HAVING count(*) > 1

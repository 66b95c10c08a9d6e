SELECT (grouping(r_name) + grouping(c_mktsegment))::INT AS total_level, r_name, c_mktsegment,
       count(*) AS n_customers, sum(c_acctbal) FILTER (isfinite(c_acctbal)) AS total_balance
FROM customer
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, c_mktsegment)
HAVING count(*) > 0

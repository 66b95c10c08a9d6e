SELECT r_name, p_brand, count(*) AS n_lines,
       sum(l_extendedprice * (1 - l_discount))
           FILTER (isfinite(l_extendedprice) AND isfinite(l_discount)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
JOIN part ON l_partkey = p_partkey
GROUP BY r_name, p_brand

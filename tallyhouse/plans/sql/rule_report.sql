WITH lines AS (
    SELECT DISTINCT * FROM purchase_lines
), line_totals AS (
    SELECT purchase_id, sum(amount_cents) AS lines_cents
    FROM lines GROUP BY purchase_id HAVING count(amount_cents) = count(*)
), rules(rule_name) AS (
    VALUES ('quantity_positive'), ('discount_in_range'), ('shipped_in_order'),
           ('delivered_in_order'), ('total_matches_lines'), ('balance_not_negative')
), results(rule_name, passed) AS (
    SELECT 'quantity_positive', quantity > 0 FROM lines
    UNION ALL SELECT 'discount_in_range', discount_pct BETWEEN 0 AND 100 FROM lines
    UNION ALL SELECT 'shipped_in_order', shipped_on >= placed_ts::DATE
              FROM lines LEFT JOIN purchases USING (purchase_id)
    UNION ALL SELECT 'delivered_in_order', delivered_ts >= placed_ts FROM purchases
    UNION ALL SELECT 'total_matches_lines', total_cents = lines_cents
              FROM purchases LEFT JOIN line_totals USING (purchase_id)
    UNION ALL SELECT 'balance_not_negative', balance_cents >= 0 FROM shoppers
)
SELECT rules.rule_name, count(passed) AS n_checked,
       count(results.rule_name) - count(passed) AS n_skipped,
       count(*) FILTER (NOT passed) AS n_failed, n_failed / nullif(n_checked, 0) AS fail_share
FROM rules LEFT JOIN results ON rules.rule_name = results.rule_name
GROUP BY rules.rule_name

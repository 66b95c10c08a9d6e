SELECT grouping(area, channel, payment)::INT AS margin_code, area, channel, payment,
       count(*) AS n_purchases, count(DISTINCT shopper_id) AS n_shoppers,
       coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents
FROM purchases LEFT JOIN cities USING (city_id)
GROUP BY CUBE (area, channel, payment)
HAVING count(*) > 0

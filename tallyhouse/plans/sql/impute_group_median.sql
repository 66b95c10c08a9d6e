WITH medians AS (
    SELECT shopper_id, income::DOUBLE AS given,
           median(income::DOUBLE) OVER (PARTITION BY city_id, tier) AS of_group,
           median(income::DOUBLE) OVER () AS of_all
    FROM shoppers
)
SELECT shopper_id, coalesce(given, of_group, of_all) AS income_filled,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN of_group IS NOT NULL THEN 'group'
            WHEN of_all IS NOT NULL THEN 'overall' ELSE 'none' END AS fill_source
FROM medians

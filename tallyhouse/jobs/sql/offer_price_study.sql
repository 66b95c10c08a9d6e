WITH split AS (
    SELECT *, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(trim(
                   CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' '), '')
           ) AS fields
    FROM offer_lines
    WHERE line_no > 1
), typed AS (
    SELECT offer_line_id, file_name, line_no, well_formed,
           fields[1] AS seller, fields[2] AS sku, fields[5] AS remark,
           CASE WHEN regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND fields[3] NOT LIKE '0000%'
                THEN TRY_CAST(fields[3] AS DATE) END AS seen_on,
           CASE WHEN regexp_full_match(fields[4], '¥?[0-9]{1,9}(\.[0-9]{1,2})?')
                THEN (TRY_CAST(ltrim(fields[4], '¥') AS DECIMAL(14, 2)) * 100)::BIGINT
           END AS price_cents
    FROM split
), latest AS (
    SELECT * FROM typed
    WHERE well_formed AND seller IS NOT NULL AND sku IS NOT NULL
      AND seen_on IS NOT NULL AND price_cents IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY seller, sku ORDER BY seen_on DESC, offer_line_id DESC) = 1
), listed AS (
    SELECT * FROM products WHERE list_cents > 0
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1
)
SELECT category, count(*) AS n_offers, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (price_cents < list_cents) AS n_cheaper,
       median(price_cents / list_cents) AS median_ratio
FROM latest JOIN listed USING (sku)
GROUP BY category

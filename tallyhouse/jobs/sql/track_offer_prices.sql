WITH split AS (
    SELECT *, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(trim(
                   CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' '), '')
           ) AS fields
    FROM offer_lines
), typed AS (
    SELECT well_formed, fields[1] AS seller, fields[2] AS sku,
           CASE WHEN regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND fields[3] NOT LIKE '0000%'
                THEN TRY_CAST(fields[3] AS DATE) END AS seen_on,
           CASE WHEN regexp_full_match(fields[4], '¥?[0-9]{1,9}(\.[0-9]{1,2})?')
                THEN (TRY_CAST(ltrim(fields[4], '¥') AS DECIMAL(14, 2)) * 100)::BIGINT
           END AS price_cents
    FROM split
), lowest AS (
    SELECT seller, sku, seen_on, min(price_cents) AS price_cents FROM typed
    WHERE well_formed AND seller IS NOT NULL AND sku IS NOT NULL
      AND seen_on IS NOT NULL AND price_cents IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(price_cents) OVER (PARTITION BY seller, sku ORDER BY seen_on) AS prev_cents
FROM lowest
QUALIFY prev_cents IS DISTINCT FROM price_cents

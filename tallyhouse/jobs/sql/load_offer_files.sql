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
), checked AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape'
                   WHEN seller IS NULL OR sku IS NULL THEN 'missing_key'
                   WHEN seen_on IS NULL THEN 'bad_date'
                   WHEN price_cents IS NULL THEN 'bad_price' ELSE 'ok' END AS verdict
    FROM typed
)
SELECT file_name, line_no, verdict, seller, sku, seen_on, price_cents, remark
FROM checked WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, verdict FROM checked WHERE verdict <> 'ok'

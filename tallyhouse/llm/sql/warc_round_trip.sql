WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS digest_bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           regexp_extract_all(digest_bits, '.{5}'),
           lambda bits: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || bits)::INTEGER + 1, 1)
       ), '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads

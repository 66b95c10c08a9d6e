WITH cleaned AS (
    SELECT shopper_id, lower(trim(email, ' ')) AS clean_email
    FROM shoppers WHERE trim(email, ' ') <> ''
), pairs AS (
    -- DuckDB counts edits of bytes, of which a code point has up to four.
    SELECT a.*, b.shopper_id AS other_id, b.clean_email AS other_email,
           array_to_string(list_distinct(split(a.clean_email || b.clean_email, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS single_bytes
    FROM cleaned a JOIN cleaned b ON levenshtein(a.clean_email, b.clean_email) BETWEEN 1 AND 8
), measured AS (
    SELECT *, levenshtein(translate(clean_email, used, single_bytes),
                          translate(other_email, used, single_bytes))::INTEGER AS distance
    FROM pairs
)
SELECT shopper_id, clean_email, count(*) AS n_similar,
       first(other_id ORDER BY distance, other_id) AS nearest_id, min(distance) AS nearest_distance
FROM measured
WHERE distance <= 2
GROUP BY shopper_id, clean_email

WITH RECURSIVE cleaned AS (
    SELECT shopper_id, lower(trim(email, ' ')) AS clean_email
    FROM shoppers WHERE trim(email, ' ') <> ''
), spellings AS (
    SELECT clean_email AS email, min(shopper_id) AS first_id, count(*) AS n
    FROM cleaned GROUP BY clean_email
), pairs AS (
    -- DuckDB counts edits of bytes, of which a code point has up to four.
    SELECT a.email, b.email AS other,
           array_to_string(list_distinct(split(a.email || b.email, '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS single_bytes
    FROM spellings a JOIN spellings b ON levenshtein(a.email, b.email) <= 4
), links AS (
    SELECT email, other,
           levenshtein(translate(email, used, single_bytes), translate(other, used, single_bytes))
               AS distance
    FROM pairs
), reached(clean_email, email) AS (
    SELECT email, email FROM spellings
    UNION
    SELECT clean_email, if(distance = 1, other, email) FROM reached JOIN links USING (email)
)
SELECT shopper_id, clean_email, min(first_id) AS group_id, sum(n)::BIGINT AS group_size,
       count(*) AS n_spellings, first(email ORDER BY n DESC, first_id) AS usual_spelling
FROM cleaned JOIN reached USING (clean_email) JOIN spellings USING (email)
GROUP BY shopper_id, clean_email

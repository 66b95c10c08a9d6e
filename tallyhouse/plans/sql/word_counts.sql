SELECT word, count(*) AS n_occurrences, count(DISTINCT review_id) AS n_reviews
FROM (
    SELECT review_id, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{M}]+')) AS word
    FROM (SELECT DISTINCT * FROM reviews)
)
GROUP BY word

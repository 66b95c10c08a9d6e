WITH counts AS (
    SELECT category, word, count(*) AS n_occurrences
    FROM (
        SELECT category, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{M}]+')) AS word
        FROM (SELECT DISTINCT * FROM reviews) JOIN products USING (product_id)
        WHERE category IS NOT NULL
    )
    GROUP BY category, word
), scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_categories,
           n_occurrences * ln((SELECT count(DISTINCT category) + 1 FROM counts) / n_categories)
               AS score
    FROM counts
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC, word))::INT
           AS rank_no,
       word, n_occurrences, n_categories, score
FROM scored
QUALIFY rank_no <= 10

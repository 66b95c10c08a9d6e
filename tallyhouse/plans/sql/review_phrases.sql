WITH texts AS (
    SELECT regexp_extract_all(lower(review_text), '[\p{L}\p{M}]+') AS words
    FROM (SELECT DISTINCT * FROM reviews)
), neighbours AS (
    SELECT words[i] AS first_word, words[i + 1] AS second_word
    FROM (SELECT words, unnest(range(1, len(words))) AS i FROM texts)
)
SELECT first_word, second_word, count(*) AS n_occurrences,
       log2(count(*) * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY first_word)
            / sum(count(*)) OVER (PARTITION BY second_word)) AS pmi_bits
FROM neighbours
GROUP BY first_word, second_word
QUALIFY n_occurrences >= 5

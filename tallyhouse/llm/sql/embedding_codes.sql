WITH RECURSIVE vectors AS (
    SELECT vec_id, label,
           list_transform(embedding, lambda x: floor(4096 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place // (len(steps) // 8) AS part, place, steps[place + 1] AS own
    FROM (SELECT *, unnest(range(len(steps))) AS place FROM vectors)
), seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM vectors QUALIFY entry < 16
), history(n_rounds, part, entry, place, centre) AS (
    SELECT 0, part, entry, place, own FROM components JOIN seeds USING (vec_id)
    UNION ALL
    (
        WITH nearest AS (
            SELECT vec_id, part, entry, sum((own - centre) * (own - centre)) AS distance
            FROM components JOIN history USING (part, place)
            GROUP BY vec_id, part, entry
            QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
        ), means AS (
            SELECT entry, place, floor(sum(own) / count(*))::BIGINT AS mean
            FROM nearest JOIN components USING (vec_id, part)
            GROUP BY entry, place
        )
        SELECT n_rounds + 1, part, entry, place, coalesce(mean, centre)
        FROM history LEFT JOIN means USING (entry, place)
        WHERE n_rounds < 6
    )
), codebooks AS MATERIALIZED (
    FROM history WHERE n_rounds = 6
), assigned AS (
    SELECT vec_id, part, entry, sum((own - centre) * (own - centre)) AS distance
    FROM components JOIN codebooks USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM assigned
    GROUP BY vec_id
)
SELECT vec_id, code, error,
       (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks)
           AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)

WITH RECURSIVE identifiers AS (
    SELECT shopper_id, 'email ' || lower(trim(email, ' ')) AS identifier
    FROM shoppers WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT shopper_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM shoppers WHERE regexp_matches(phone, '[1-9]')
), reached(shopper_id, other_id) AS (
    SELECT shopper_id, shopper_id FROM shoppers
    UNION
    SELECT reached.shopper_id, b.shopper_id
    FROM reached
    JOIN identifiers a ON a.shopper_id = reached.other_id
    JOIN identifiers b USING (identifier)
)
SELECT shopper_id, min(other_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY shopper_id

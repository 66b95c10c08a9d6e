SELECT shopper_id, edit_id, edited_ts AS valid_from,
       lead(edited_ts) OVER (PARTITION BY shopper_id ORDER BY edited_ts, edit_id) AS valid_to,
       city_id, tier, balance_cents
FROM (SELECT DISTINCT * FROM shopper_edits)
QUALIFY NOT is_delete AND valid_to IS DISTINCT FROM valid_from
UNION ALL
SELECT shopper_id, NULL, NULL,
       (SELECT min(edited_ts) FROM shopper_edits e WHERE e.shopper_id = s.shopper_id),
       city_id, tier, balance_cents
FROM shoppers s

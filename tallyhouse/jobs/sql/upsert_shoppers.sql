WITH deciding AS (
    SELECT * FROM shopper_edits
    QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY edited_ts DESC, edit_id DESC) = 1
)
SELECT shopper_id, city_id, tier, balance_cents, edit_id AS last_edit_id
FROM deciding WHERE NOT is_delete
UNION ALL
SELECT shopper_id, city_id, tier, balance_cents, NULL
FROM shoppers ANTI JOIN deciding USING (shopper_id)

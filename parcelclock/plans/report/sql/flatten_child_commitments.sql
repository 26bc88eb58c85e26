SELECT id AS child_order_id, 'charge' AS kind, (place - 1)::INT AS entry_index, external_id,
    entry.charges_type AS entry_type, entry.charges_applicablevalue AS amount, dt
FROM (
    SELECT id, external_id, dt, unnest(commitments.charges) AS entry,
        generate_subscripts(commitments.charges, 1) AS place
    FROM child_orders
)
WHERE entry IS NOT NULL
UNION ALL
SELECT id, 'gratification', (place - 1)::INT, external_id,
    entry.gratificationdetail_type, entry.gratificationdetail_amount, dt
FROM (
    SELECT id, external_id, dt, unnest(commitments.gratifications) AS entry,
        generate_subscripts(commitments.gratifications, 1) AS place
    FROM child_orders
)
WHERE entry IS NOT NULL

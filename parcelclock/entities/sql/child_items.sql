-- The non-null items of new-system orders.
SELECT id, external_id, item.item_id, item.fulfilability, item.dt
FROM (SELECT id, external_id, unnest(order_items) AS item FROM child_orders)
WHERE item IS NOT NULL

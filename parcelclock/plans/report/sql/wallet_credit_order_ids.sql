SELECT id, vendor_order_id AS parent_order_id, order_id AS child_order_id, amount,
    EXISTS (SELECT 1 FROM child_orders c WHERE c.external_id = w.order_id)::INT AS known_child
FROM guarantee_credits w
WHERE dt >= DATE '2024-05-01'

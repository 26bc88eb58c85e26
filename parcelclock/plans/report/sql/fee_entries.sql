-- The priority fees of both order systems.
SELECT order_id, fee FROM old_charges WHERE created_at >= DATE '2024-05-01'
UNION ALL
SELECT c.external_id, f.amount
FROM child_orders c
LEFT JOIN new_fees f ON f.child_order_id = c.id
WHERE c.dt >= DATE '2024-05-01'

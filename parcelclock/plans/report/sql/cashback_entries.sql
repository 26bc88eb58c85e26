-- The cashback of both order systems.
SELECT order_id, is_credited, try_cast(split_part(plain_amount, '.', 1) AS INT) AS cashback
FROM old_cashbacks
WHERE dt >= DATE '2024-05-01'
UNION ALL
SELECT c.external_id, if(w.id IS NULL, 0, 1), trunc(o.amount)::INT
FROM child_orders c
LEFT JOIN new_offers o ON o.child_order_id = c.id
LEFT JOIN guarantee_credits w ON w.order_id = c.external_id AND w.dt >= DATE '2024-05-01'
WHERE c.dt >= DATE '2024-05-01'

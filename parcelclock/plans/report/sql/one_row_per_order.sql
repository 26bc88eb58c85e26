SELECT p.order_id, min(order_placed_at) AS order_placed_time, max(deadline) AS end_edd_time,
    count(DISTINCT shipment_id) AS shipments, max(delivered_time) AS delivered_time,
    max(total_amount) AS gmv, if(count(c.id) > 0, 1, 0) AS wallet_credited
FROM reported_pairs p
LEFT JOIN warehouse_orders w
    ON w.external_order_id = p.external_order_id AND w.dt >= DATE '2024-05-01'
LEFT JOIN guarantee_credits c ON c.order_id = p.order_id AND c.dt >= DATE '2024-05-01'
GROUP BY p.order_id

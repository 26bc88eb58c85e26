-- The non-null charges of old-system orders.
SELECT order_id::VARCHAR AS order_id, charge.priority_delivery_charge AS fee, charge.created_at
FROM (SELECT order_id, unnest(charges) AS charge FROM customer_orders)
WHERE charge IS NOT NULL

-- The non-null cashbacks of old-system orders; the amount is null unless it is a plain number.
SELECT order_id::VARCHAR AS order_id, entry.is_credited, entry.dt,
    CASE WHEN regexp_full_match(entry.priority_delivery_cashback, '[+-]?[0-9]+(\.[0-9]+)?')
        THEN entry.priority_delivery_cashback END AS plain_amount
FROM (SELECT order_id, unnest(cashbacks) AS entry FROM customer_orders)
WHERE entry IS NOT NULL

SELECT *, credited_amount > offered_amount AS overpaid
FROM (
    SELECT order_id, count(*) AS credits,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS credited_amount,
        coalesce(any_value(offer), 0)::DECIMAL(10, 2) AS offered_amount
    FROM guarantee_credits
    LEFT JOIN (SELECT external_id AS order_id, max(amount) AS offer FROM new_offers GROUP BY ALL)
        USING (order_id)
    WHERE order_id IN (SELECT external_id FROM child_orders)
    GROUP BY order_id
)

SELECT order_id, shipment_id, taken AS tat_placed_delivered,
    CASE
        WHEN taken > 600 AND delivery::DATE > order_placed_at::DATE THEN taken - 600
        WHEN taken > 0 THEN taken
    END AS tat_placed_delivered_working_hrs,
    date_diff('second', ready, delivery) / 60 AS tat_rfd_delivered
FROM (SELECT *, date_diff('second', order_placed_at, delivery) / 60 AS taken FROM reported_pairs)
LEFT JOIN warehouse_steps USING (external_order_id)

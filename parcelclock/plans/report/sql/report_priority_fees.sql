SELECT order_id, fee AS priority_fee_collected
FROM reported_rows
LEFT JOIN fee_entries USING (order_id)

SELECT order_id,
    if(is_credited = 1, cashback, 0) AS priority_delivery_cashback,
    coalesce(is_credited, 0) AS cashback_credited_flag
FROM reported_rows
LEFT JOIN cashback_entries USING (order_id)

WITH picked AS (
    SELECT * FROM order_facts JOIN warehouse_orders USING (external_order_id)
),
shipped AS (
    SELECT * FROM order_facts JOIN shipments USING (reference_id)
),
checks(order_id, check_name, first_time, second_time) AS (
    SELECT order_id, 'task_before_placed', min_task_created_time, order_placed_at FROM picked
    UNION ALL SELECT order_id, 'assigned_before_created', min_task_assigned_time,
        min_task_created_time FROM picked
    UNION ALL SELECT order_id, 'dispatch_before_ready', first_mile_out_time_forward, max_rfd_time
    FROM shipped
    UNION ALL SELECT order_id, 'delivered_before_out', delivered_time, first_ofd_time FROM shipped
    UNION ALL SELECT order_id, 'delivered_before_placed', delivered_time, order_placed_at
    FROM shipped
)
SELECT order_id, check_name,
    max(date_diff('microsecond', first_time, second_time)) / 1e6 AS worst_seconds
FROM checks
WHERE first_time < second_time
GROUP BY ALL

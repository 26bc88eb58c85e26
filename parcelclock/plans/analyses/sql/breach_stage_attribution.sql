SELECT DISTINCT order_id, shipment_id, deadline,
    CASE
        WHEN order_placed_at > deadline THEN 'placement'
        WHEN (
            SELECT min(min_task_assigned_time) FROM warehouse_orders w
            WHERE w.external_order_id = p.external_order_id
        ) > deadline THEN 'picker_wait'
        WHEN max_rfd_time > deadline THEN 'packing'
        WHEN first_mile_out_time_forward > deadline THEN 'first_mile'
        WHEN first_ofd_time > deadline THEN 'mid_mile'
        ELSE 'last_mile'
    END AS stage,
    date_diff('second', deadline, delivered_time) AS seconds_late
FROM priority_pairs p
WHERE late

SELECT order_id, shipment_id, picker_task_creation_time, picker_task_assigned_time,
    if(invoiced >= max_rfd_time, min_ready_for_billing_time, invoiced) AS wh_billing_time,
    min_ready_for_billing_time, cx_billing_time, picker_wait_time,
    picker_wait_time AS tat_picker_prioritization,
    date_diff(
        'second', picker_task_creation_time, coalesce(max_rfd_time, first_mile_out_time_forward)
    ) / 60 AS tat_picker_task_rfd,
    tat_picker_task_assigned_wh_billing, delivery_charges_collected, gmv
FROM reported_pairs
LEFT JOIN warehouse_steps USING (external_order_id)

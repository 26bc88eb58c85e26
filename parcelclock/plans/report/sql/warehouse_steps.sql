-- What the report takes from a warehouse row alone.
SELECT external_order_id,
    min_task_created_time AS picker_task_creation_time,
    min_task_assigned_time AS picker_task_assigned_time,
    min_ready_for_billing_time,
    min_store_invoice_generated_time AS invoiced,
    min_customer_invoice_generated_time AS cx_billing_time,
    max_rfd_time AS ready,
    date_diff('second', min_task_created_time, min_task_assigned_time) / 60 AS picker_wait_time,
    date_diff('second', min_task_assigned_time, min_store_invoice_generated_time) / 60
        AS tat_picker_task_assigned_wh_billing,
    delivery_charge AS delivery_charges_collected,
    total_amount AS gmv
FROM reported_warehouse_rows

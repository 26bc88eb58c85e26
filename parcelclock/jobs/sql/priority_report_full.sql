-- Each order and shipment pair with every combination of its other matches.
WITH pairs AS (
    SELECT *, date_diff('second', order_placed_at, delivery) / 60 AS taken FROM reported_pairs
)
SELECT p.order_id, p.external_order_id AS wh_order_id,
    if(delivered_time IS NULL, NULL, p.order_id) AS delivered_order_id,
    mercury_client, order_status,
    coalesce(thea_city_name, supplier_city_name) AS supplier_city_name, delivery_city_name,
    flash_asset_name AS asset_name, delivery_pincode AS destination_pincode,
    speinter_name AS sprinter_name, trip_id, task_id, order_placed_date,
    order_placed_at AS order_placed_time, hour(order_placed_at)::INT AS order_placed_hour,
    min_cancelled_time AS cancellation_time, deadline AS end_edd_time, delivered_time,
    picker_task_creation_time, picker_task_assigned_time,
    if(invoiced >= p.max_rfd_time, min_ready_for_billing_time, invoiced) AS wh_billing_time,
    min_ready_for_billing_time, cx_billing_time,
    mid_mile_out_time_forward AS retailer_dispatch_time,
    first_mile_out_time_forward AS warehouse_dispatch_time, first_ofd_time, latest_ofd_time,
    shipment_cancellation_time AS flash_cancellation_time,
    if(shipment_cancellation_time >= latest_ofd_time, 1, 0) AS cancelled_after_ofd_flag,
    last_mile_first_attempt_time,
    if(delivery <= deadline, 1, 0) AS edt_adherence_flag,
    if(delivery > deadline, 1, 0) AS breached_flag,
    if(doctor, 1, 0) AS is_doctor_program, if(skipped, 1, 0) AS is_cc_skip,
    is_cust_logistics_delay AS cx_delay_flag, if(is_jit = 1, 1, 0) AS jit_flag, sidelined_flag,
    if(shipment_status = 'VERIFY' OR shipment_rerouted = 1, 1, 0) AS wrong_pincode_flag,
    calls.cc_tat, taken AS tat_placed_delivered,
    if(taken > 0, taken - if(taken > 600 AND delivery::DATE > order_placed_at::DATE, 600, 0), NULL)
        AS tat_placed_delivered_working_hrs,
    picker_wait_time, picker_wait_time AS tat_picker_prioritization,
    date_diff('second', ready, delivery) / 60 AS tat_rfd_delivered,
    date_diff(
        'second', picker_task_creation_time, coalesce(p.max_rfd_time, first_mile_out_time_forward)
    ) / 60 AS tat_picker_task_rfd,
    tat_picker_task_assigned_wh_billing, delivery_charges_collected,
    fee AS priority_fee_collected, loyalty_order AS loyalty_program_order_flag, gmv,
    coalesce(user_age, 'Old User') AS new_old_user_flag, chronic_flag,
    if(is_credited = 1, cashback, 0) AS priority_delivery_cashback,
    coalesce(is_credited, 0) AS cashback_credited_flag,
    marketplace_flag, p.max_rfd_time AS rfd_time, refrigeration_flag AS refrigerated_flag,
    rerouted_flag, is_partially_delivered, user_type_monthly, tenant,
    coalesce(retailer_type, 'Others') AS retailer_type, delivery_type,
    if(fm_created_on IS NULL, 0, 1) AS fm_pickup,
    order_source, p.lbn, partner_name, partner AS logistic_partner,
    stock.total_ucodes, stock.green_ucodes,
    if(is_jit = 1 AND if(
        order_source = 'PRODUCT_OMS', all_green_flag = 1, stock.green_ucodes = stock.total_ucodes
    ), 1, 0) AS green_to_jit_flag,
    order_placed_at::DATE AS dt
FROM pairs p
LEFT JOIN stage_item_availability stock ON stock.order_id::VARCHAR = p.order_id
LEFT JOIN child_order_availability child ON child.external_id = p.order_id
LEFT JOIN confirmation_entries calls ON calls.order_id = p.order_id
LEFT JOIN fee_entries fees ON fees.order_id = p.order_id
LEFT JOIN cashback_entries refunds ON refunds.order_id = p.order_id
LEFT JOIN (SELECT * FROM checkout_segments WHERE dt >= DATE '2024-05-01') USING (parent_order_id)
LEFT JOIN warehouse_steps USING (external_order_id)
LEFT JOIN latest_first_mile_log USING (lbn)
LEFT JOIN flagged_latest_tasks USING (shipment_id)
LEFT JOIN retailer_types USING (partner_id)

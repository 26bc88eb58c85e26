SELECT order_id, shipment_id, if(delivered_time IS NULL, NULL, order_id) AS delivered_order_id,
    delivered_time, mid_mile_out_time_forward AS retailer_dispatch_time,
    first_mile_out_time_forward AS warehouse_dispatch_time, first_ofd_time, latest_ofd_time,
    shipment_cancellation_time AS flash_cancellation_time,
    if(shipment_cancellation_time >= latest_ofd_time, 1, 0) AS cancelled_after_ofd_flag,
    is_cust_logistics_delay AS cx_delay_flag,
    if(shipment_status = 'VERIFY' OR shipment_rerouted = 1, 1, 0) AS wrong_pincode_flag,
    lbn, partner_name, partner AS logistic_partner
FROM reported_pairs

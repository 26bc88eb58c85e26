SELECT order_id, shipment_id, deadline AS end_edd_time, delivery AS delivery_time,
    if(delivery <= deadline, 1, 0) AS edt_adherence_flag,
    if(delivery > deadline, 1, 0) AS breached_flag
FROM reported_pairs

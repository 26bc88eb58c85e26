SELECT order_id, external_order_id AS wh_order_id, mercury_client, order_status,
    coalesce(thea_city_name, supplier_city_name) AS supplier_city_name, delivery_city_name,
    flash_asset_name AS asset_name, delivery_pincode AS destination_pincode,
    speinter_name AS sprinter_name, order_placed_date, order_placed_at AS order_placed_time,
    hour(order_placed_at)::INT AS order_placed_hour, min_cancelled_time AS cancellation_time,
    if(is_jit = 1, 1, 0) AS jit_flag, sidelined_flag, marketplace_flag, max_rfd_time AS rfd_time,
    refrigeration_flag AS refrigerated_flag, rerouted_flag, is_partially_delivered, delivery_type,
    order_source, order_placed_at::DATE AS dt
FROM reported_rows

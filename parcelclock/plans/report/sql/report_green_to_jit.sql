SELECT o.order_id, stock.total_ucodes, stock.green_ucodes,
    if(is_jit = 1 AND if(
        order_source = 'PRODUCT_OMS', all_green_flag = 1, stock.green_ucodes = stock.total_ucodes
    ), 1, 0) AS green_to_jit_flag
FROM reported_rows o
LEFT JOIN stage_item_availability stock ON stock.order_id::VARCHAR = o.order_id
LEFT JOIN child_order_availability child ON child.external_id = o.order_id

SELECT order_id, loyalty_order AS loyalty_program_order_flag,
    coalesce(user_age, 'Old User') AS new_old_user_flag, chronic_flag, user_type_monthly, tenant,
    coalesce(retailer_type, 'Others') AS retailer_type
FROM reported_rows
LEFT JOIN (SELECT * FROM checkout_segments WHERE dt >= DATE '2024-05-01') USING (parent_order_id)
LEFT JOIN retailer_types USING (partner_id)

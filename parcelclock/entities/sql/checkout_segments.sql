-- Each checkout row's customer segment.
SELECT order_id AS parent_order_id, tenant, user_type_monthly, loyalty_order, chronic_flag, dt,
    if(user_type_monthly IN ('New User', 'Placed_but_not_fulfilled'), 'New User', 'Old User')
        AS user_age
FROM customer_orders

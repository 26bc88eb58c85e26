WITH segmented AS (
    SELECT order_id, external_order_id, min_cancelled_time, tenant, loyalty_order,
        coalesce(user_age, 'Old User') AS new_old_user_flag,
        (SELECT max(total_amount) FROM warehouse_orders w
            WHERE w.external_order_id = o.external_order_id) AS goods
    FROM priority_rows o
    LEFT JOIN checkout_segments USING (parent_order_id)
)
SELECT tenant, new_old_user_flag, loyalty_order, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (min_cancelled_time IS NOT NULL) AS cancelled,
    coalesce(sum(goods) FILTER (copy_number = 1), 0)::DECIMAL(20, 2) AS gmv
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tenant, new_old_user_flag, loyalty_order, external_order_id
    ) AS copy_number
    FROM segmented
)
GROUP BY ALL

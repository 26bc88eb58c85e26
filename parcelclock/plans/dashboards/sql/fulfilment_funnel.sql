WITH progress AS (
    SELECT order_id, date_trunc('week', min(order_placed_at))::DATE AS week_start,
        CASE
            WHEN count(delivered_time) > 0 THEN 6
            WHEN count(first_ofd_time) > 0 THEN 5
            WHEN count(first_mile_out_time_forward) > 0 THEN 4
            WHEN count(min_store_invoice_generated_time) > 0 THEN 3
            WHEN count(min_task_assigned_time) > 0 THEN 2
            ELSE 1
        END AS reached
    FROM priority_pairs
    LEFT JOIN warehouse_orders USING (external_order_id)
    WHERE order_placed_at IS NOT NULL
    GROUP BY order_id
)
SELECT *, orders / nullif(lag(orders) OVER (PARTITION BY week_start ORDER BY step), 0) AS conversion
FROM (
    SELECT week_start, step, count(*) FILTER (reached >= step) AS orders
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step FROM progress)
    GROUP BY ALL
)

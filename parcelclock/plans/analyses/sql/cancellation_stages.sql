WITH cancelled AS (
    SELECT order_id, min(min_cancelled_time) AS cancelled_at, max(deadline) AS due,
        min(min_task_assigned_time) AS picking, min(min_store_invoice_generated_time) AS billed,
        min(first_mile_out_time_forward) AS dispatched, min(first_ofd_time) AS went_out
    FROM priority_pairs
    LEFT JOIN warehouse_orders USING (external_order_id)
    WHERE min_cancelled_time IS NOT NULL
    GROUP BY order_id
),
counted AS (
    SELECT date_trunc('week', cancelled_at)::DATE AS week_start,
        CASE
            WHEN went_out <= cancelled_at THEN 'out_for_delivery'
            WHEN dispatched <= cancelled_at THEN 'dispatched'
            WHEN billed <= cancelled_at THEN 'billed'
            WHEN picking <= cancelled_at THEN 'picking'
            ELSE 'placed'
        END AS stage,
        count(*) AS orders, count(*) FILTER (cancelled_at > due) AS overdue
    FROM cancelled
    GROUP BY ALL
)
SELECT *, orders / sum(orders) OVER (PARTITION BY week_start) AS week_share FROM counted

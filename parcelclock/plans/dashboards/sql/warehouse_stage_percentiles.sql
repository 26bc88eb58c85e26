WITH durations AS (
    SELECT partner_id,
        unnest(['picker_wait', 'billing', 'ready']) AS stage,
        unnest([
            date_diff('second', min_task_created_time, min_task_assigned_time),
            date_diff('second', min_task_assigned_time, min_store_invoice_generated_time),
            date_diff('second', min_task_created_time, max_rfd_time)
        ]) / 60 AS taken
    FROM (SELECT DISTINCT * FROM warehouse_orders)
    JOIN (SELECT DISTINCT external_order_id, partner_id FROM priority_rows)
        USING (external_order_id)
    WHERE partner_id IS NOT NULL
)
SELECT partner_id, stage, count(*) AS durations, avg(taken) AS mean_minutes,
    quantile_cont(taken, 0.5) AS p50, quantile_cont(taken, 0.9) AS p90,
    quantile_cont(taken, 0.99) AS p99
FROM durations
WHERE taken >= 0
GROUP BY ALL

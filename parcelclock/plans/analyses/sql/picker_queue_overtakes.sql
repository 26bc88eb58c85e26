WITH queued_picks AS MATERIALIZED (
    SELECT partner_id, external_order_id,
        min(min_task_created_time) AS created_at, min(min_task_assigned_time) AS assigned_at,
        bool_or(flash_priority_delivery_flag = 1) IS TRUE AS is_priority
    FROM order_facts
    JOIN warehouse_orders USING (external_order_id)
    WHERE partner_id IS NOT NULL
    GROUP BY ALL
    HAVING assigned_at >= created_at
)
SELECT partner_id, p.external_order_id, p.created_at, p.assigned_at,
    count(*) FILTER (o.created_at < p.created_at AND o.assigned_at > p.created_at) AS waiting_ahead,
    count(*) FILTER (
        NOT o.is_priority AND o.created_at > p.created_at AND o.assigned_at < p.assigned_at
    ) AS overtaken_by
FROM queued_picks p
JOIN queued_picks o USING (partner_id)
WHERE p.is_priority
GROUP BY ALL

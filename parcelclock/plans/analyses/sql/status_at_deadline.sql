SELECT p.order_id, p.shipment_id, p.deadline, l.status AS last_status, l.local_at AS status_time
FROM priority_pairs p
LEFT JOIN trip_tasks t ON t.shipment_id = p.shipment_id
LEFT JOIN timed_logs l
    ON l.task_id = t.task_id AND l.status IS NOT NULL AND l.local_at <= p.deadline
WHERE p.shipment_id IS NOT NULL AND p.deadline IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.order_id, p.shipment_id, p.deadline
    ORDER BY l.local_at DESC NULLS LAST, l.status DESC
) = 1

SELECT order_id, shipment_id, trip_id, task_id, last_mile_first_attempt_time,
    EXISTS (
        SELECT 1 FROM timed_scans s
        WHERE s.lbn = p.lbn AND s.dt >= DATE '2024-05-01' AND s.utc_at IS NOT NULL
    )::INT AS fm_pickup
FROM reported_pairs p
LEFT JOIN flagged_latest_tasks USING (shipment_id)

SELECT t.shipment_id, min(local_at) AS last_mile_first_attempt_time,
    min(local_at) FILTER (status = 'COMPLETED') AS actual_delivered_time
FROM trip_tasks t
JOIN closing_logs USING (task_id)
WHERE t.shipment_id IS NOT NULL
GROUP BY ALL

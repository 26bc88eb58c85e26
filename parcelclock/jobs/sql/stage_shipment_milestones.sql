SELECT t.shipment_id,
    min(l.local_at) AS last_mile_first_attempt_time,
    min(l.local_at) FILTER (l.status = 'COMPLETED') AS actual_delivered_time
FROM timed_tasks t
LEFT JOIN (SELECT * FROM closing_logs WHERE least(dt, utc_at::DATE) >= DATE '2024-05-01') l
    USING (task_id)
WHERE t.utc_at >= DATE '2024-05-01'
GROUP BY ALL

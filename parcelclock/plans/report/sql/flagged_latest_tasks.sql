-- The recent tasks that are flagged as their shipment's latest.
SELECT shipment_id, trip_id, task_id
FROM trip_tasks
WHERE dt >= DATE '2024-05-01' AND latest_task_flag = 1

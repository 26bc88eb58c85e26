SELECT *,
    CASE WHEN date_diff('second', started_at, ended_at) > 0
        THEN completed_tasks / (date_diff('second', started_at, ended_at) / 3600)
    END AS completed_per_hour
FROM (
    SELECT trip_id, count(DISTINCT t.task_id) AS tasks, count(DISTINCT t.shipment_id) AS shipments,
        count(DISTINCT t.task_id) FILTER (status = 'COMPLETED') AS completed_tasks,
        min(local_at) FILTER (status = 'STARTED') AS started_at,
        max(local_at) FILTER (status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED'))
            AS ended_at
    FROM trip_tasks t
    LEFT JOIN timed_logs l ON l.task_id = t.task_id AND l.local_at IS NOT NULL
    WHERE trip_id IS NOT NULL
    GROUP BY trip_id
)

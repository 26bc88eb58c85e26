WITH tried AS (
    SELECT t.shipment_id, task_id, min(local_at) AS closed,
        first(status ORDER BY local_at, status) AS outcome,
        bool_or(status = 'COMPLETED') AS completed
    FROM trip_tasks t
    JOIN closing_logs USING (task_id)
    WHERE t.shipment_id IS NOT NULL
    GROUP BY ALL
)
SELECT shipment_id, count(*) AS attempts, min(closed) AS first_attempt_time,
    min(outcome) FILTER (place = 1) AS first_outcome,
    min(place) FILTER (completed) AS delivered_on_attempt
FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY closed, task_id) AS place
    FROM tried
)
GROUP BY ALL

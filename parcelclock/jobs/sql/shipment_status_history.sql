WITH status_reports AS (
    SELECT t.shipment_id, max(l.status) AS status, l.local_at AS valid_from
    FROM trip_tasks t
    JOIN timed_logs l USING (task_id)
    WHERE t.shipment_id IS NOT NULL AND l.status IS NOT NULL AND l.local_at IS NOT NULL
    GROUP BY t.shipment_id, l.local_at
),
status_changes AS (
    SELECT * FROM status_reports
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY shipment_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY shipment_id ORDER BY valid_from) AS valid_to
FROM status_changes

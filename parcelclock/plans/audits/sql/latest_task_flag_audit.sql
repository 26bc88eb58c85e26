WITH per_task AS (
    SELECT shipment_id, task_id, bool_or(latest_task_flag = 1) AS flagged, max(utc_at) AS created
    FROM timed_tasks
    WHERE shipment_id IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT shipment_id, task_id, flagged,
        count(*) OVER shipment AS tasks,
        count(*) FILTER (flagged) OVER shipment AS flagged_tasks
    FROM per_task
    WINDOW shipment AS (PARTITION BY shipment_id)
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY created DESC NULLS LAST, task_id DESC
    ) = 1
)
SELECT shipment_id, tasks, flagged_tasks, task_id AS latest_task_id,
    CASE flagged_tasks WHEN 0 THEN 'none_flagged' WHEN 1 THEN 'wrong_task' ELSE 'several_flagged'
    END AS finding
FROM latest
WHERE flagged_tasks <> 1 OR flagged IS NOT TRUE

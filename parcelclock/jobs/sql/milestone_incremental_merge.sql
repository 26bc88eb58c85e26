WITH builds AS (
    SELECT t.shipment_id, build.complete,
        min(l.local_at) FILTER (l.status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED'))
            AS attempted,
        min(l.local_at) FILTER (l.status = 'COMPLETED') AS delivered
    FROM trip_tasks t
    JOIN timed_logs l USING (task_id)
    JOIN (VALUES (true), (false)) build(complete) ON build.complete OR l.dt <= DATE '2024-06-10'
    WHERE t.shipment_id IS NOT NULL AND l.local_at IS NOT NULL
    GROUP BY ALL
)
SELECT merged.shipment_id,
    merged.attempted AS last_mile_first_attempt_time,
    merged.delivered AS actual_delivered_time,
    CASE
        WHEN built.shipment_id IS NULL THEN 'inserted'
        WHEN built.attempted IS DISTINCT FROM merged.attempted
            OR built.delivered IS DISTINCT FROM merged.delivered THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM (SELECT * FROM builds WHERE complete) merged
LEFT JOIN (SELECT * FROM builds WHERE NOT complete) built ON built.shipment_id = merged.shipment_id

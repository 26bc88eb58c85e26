-- Every row of the five sources that have an event time, as stored and on the local clock.
SELECT 'task_logs' AS source_table, dt, utc_at AS stored_at, local_at FROM timed_logs
UNION ALL SELECT 'trip_tasks', dt, utc_at, local_at FROM timed_tasks
UNION ALL SELECT 'first_mile_logs', dt, utc_at, local_at FROM timed_scans
UNION ALL SELECT 'order_facts', dt, order_placed_at, order_placed_at FROM order_facts
UNION ALL SELECT 'medicine_notes', dt, noted_at, noted_at
FROM (
    SELECT dt,
        CASE WHEN regexp_full_match(
            create_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) THEN try_cast(create_time AS TIMESTAMP) END AS noted_at
    FROM medicine_notes
)

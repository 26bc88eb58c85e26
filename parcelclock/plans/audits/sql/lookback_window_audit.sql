WITH audited AS (
    SELECT unnest(['task_logs', 'trip_tasks', 'first_mile_logs', 'medicine_notes', 'order_facts'])
        AS source_table, DATE '2024-05-01' AS edge
)
SELECT source_table, count(dt) AS row_count,
    count(dt) FILTER (stored_at IS NULL) AS no_time,
    count(dt) FILTER (dt >= edge) AS by_dt,
    count(dt) FILTER (stored_at >= edge) AS by_stored_time,
    count(dt) FILTER (local_at >= edge) AS by_local_time,
    count(dt) FILTER (dt >= edge AND local_at < edge) AS dt_only,
    count(dt) FILTER (dt < edge AND local_at >= edge) AS time_only
FROM audited
LEFT JOIN event_times USING (source_table)
GROUP BY source_table

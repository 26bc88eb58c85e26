SELECT date_trunc('hour', local_at) AS hour_start, status, count(*) AS events,
    count(DISTINCT task_id) AS tasks
FROM timely_events
GROUP BY ALL

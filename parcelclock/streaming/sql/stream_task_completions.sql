SELECT t.task_id, t.local_at AS created_at, l.local_at AS closed_at,
    coalesce(l.status, 'TIMED_OUT') AS outcome
FROM timed_tasks t
LEFT JOIN closing_logs l
    ON l.task_id = t.task_id AND l.local_at BETWEEN t.local_at AND t.local_at + INTERVAL 4 HOUR
WHERE t.local_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.task_id, t.local_at ORDER BY l.local_at, l.status) = 1

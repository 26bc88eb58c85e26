WITH steps AS (
    SELECT task_id, status AS from_status, lead(status) OVER history AS to_status,
        date_diff('microsecond', utc_at, lead(utc_at) OVER history) / 1e6 AS waited
    FROM (SELECT DISTINCT task_id, status, utc_at FROM timed_logs)
    WHERE task_id IS NOT NULL AND status IS NOT NULL AND utc_at IS NOT NULL
    WINDOW history AS (PARTITION BY task_id ORDER BY utc_at, status)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT task_id) AS tasks,
    avg(waited) AS mean_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status

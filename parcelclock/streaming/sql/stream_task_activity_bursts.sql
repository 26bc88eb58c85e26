WITH marked AS (
    SELECT *, if(local_at > lag(local_at) OVER history + INTERVAL 30 MINUTE, 1, 0) AS starts_burst
    FROM timely_events
    WHERE task_id IS NOT NULL
    WINDOW history AS (PARTITION BY task_id ORDER BY local_at)
)
SELECT task_id, min(local_at) AS burst_start, max(local_at) AS burst_end, count(*) AS events,
    count(*) FILTER (status = 'POSTPONED') AS postponements
FROM (
    SELECT *, sum(starts_burst) OVER (PARTITION BY task_id ORDER BY local_at) AS burst FROM marked
)
GROUP BY task_id, burst

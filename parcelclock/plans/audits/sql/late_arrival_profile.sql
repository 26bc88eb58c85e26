SELECT source_table, days_late, count(*) AS row_count, max(share) AS cumulative_share
FROM (
    SELECT source_table, (dt - local_at::DATE)::INT AS days_late,
        cume_dist() OVER (PARTITION BY source_table ORDER BY dt - local_at::DATE) AS share
    FROM event_times
    WHERE local_at IS NOT NULL
)
GROUP BY ALL

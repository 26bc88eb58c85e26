SELECT *, if(settled_at IS NULL, 'open', 'settled_late') AS alert_state
FROM (
    SELECT order_id, max(deadline) AS deadline,
        least(min(min_cancelled_time), min(delivered_time)) AS settled_at
    FROM priority_pairs
    GROUP BY order_id
)
WHERE deadline < TIMESTAMP '2024-07-01' AND (settled_at IS NULL OR settled_at > deadline)

-- The verdicts from the rows filed by 2024-06-30, against those from the rows filed by 2024-06-23.
WITH view_ends AS (
    SELECT unnest([DATE '2024-06-23', DATE '2024-06-30']) AS last_day
),
logged_then AS (
    SELECT last_day, t.shipment_id, min(l.local_at) AS logged
    FROM timed_tasks t
    JOIN timed_logs l USING (task_id)
    JOIN view_ends ON greatest(t.dt, l.dt, t.utc_at::DATE, l.utc_at::DATE) <= last_day
    WHERE l.status = 'COMPLETED'
        AND t.utc_at >= DATE '2024-05-01' AND l.utc_at >= DATE '2024-05-01' AND l.dt >= DATE '2024-05-01'
    GROUP BY ALL
),
verdicts AS (
    SELECT v.last_day = DATE '2024-06-30' AS is_now, order_id,
        min(order_placed_at)::DATE AS order_date,
        CASE bool_or(coalesce(logged, delivered_time) > deadline)
            WHEN true THEN 'breached' WHEN false THEN 'adhered' ELSE 'unknown'
        END AS verdict
    FROM reported_rows o
    JOIN view_ends v ON o.dt <= v.last_day
    LEFT JOIN stage_recent_shipments s ON s.reference_id = o.reference_id AND s.dt <= v.last_day
    LEFT JOIN logged_then l ON l.shipment_id = s.shipment_id AND l.last_day = v.last_day
    GROUP BY v.last_day, order_id
)
SELECT n.order_date, coalesce(b.verdict, 'absent') AS verdict_before, n.verdict AS verdict_now,
    count(*) AS orders
FROM verdicts n
LEFT JOIN verdicts b ON b.order_id = n.order_id AND NOT b.is_now
WHERE n.is_now AND n.order_date <= DATE '2024-06-23' AND n.verdict IS DISTINCT FROM b.verdict
GROUP BY ALL

WITH orders AS (
    SELECT min(order_placed_at)::DATE AS order_date, bool_or(delivery > deadline) AS late,
        max(deadline) AS due, count(min_cancelled_time) > 0 AS was_cancelled
    FROM reported_pairs
    GROUP BY order_id
),
days AS (
    SELECT order_date,
        count(*) FILTER (late) AS breached,
        count(*) FILTER (NOT late) AS adhered,
        count(*) FILTER (late IS NULL AND was_cancelled) AS cancelled,
        count(*) FILTER (late IS NULL AND NOT was_cancelled AND due IS NULL) AS no_deadline,
        count(*) FILTER (late IS NULL AND NOT was_cancelled AND due < '2024-07-01') AS overdue,
        count(*) FILTER (late IS NULL AND NOT was_cancelled AND due >= '2024-07-01') AS not_yet_due
    FROM orders
    GROUP BY order_date
)
SELECT *, breached / nullif(breached + adhered, 0) AS breach_rate,
    (breached + overdue) / nullif(breached + adhered + overdue, 0) AS rate_with_overdue
FROM days

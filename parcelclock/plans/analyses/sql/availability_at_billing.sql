WITH billed AS (
    SELECT order_id AS order_key, min(min_ready_for_billing_time) AS billing_time
    FROM order_facts
    JOIN warehouse_orders USING (external_order_id)
    GROUP BY ALL
),
checks AS (
    SELECT *,
        max(logged_at) FILTER (logged_at <= billing_time) OVER (PARTITION BY id) AS last_by_then
    FROM note_checks
    JOIN billed ON order_key = order_id::VARCHAR
    WHERE billing_time IS NOT NULL
)
SELECT order_id, billing_time, count(DISTINCT ucode) AS total_ucodes,
    count(DISTINCT ucode) FILTER (availability = 1) AS green_ever,
    count(DISTINCT ucode) FILTER (availability = 1 AND logged_at = last_by_then) AS green_at_billing
FROM checks
GROUP BY ALL

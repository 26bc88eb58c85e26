WITH cells AS (
    SELECT (n // 24 + 1)::INT AS order_weekday, (n % 24)::INT AS order_placed_hour,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (late IS NOT NULL) AS judged,
        count(DISTINCT order_id) FILTER (late) AS breached
    FROM range(168) week_hours(n)
    LEFT JOIN priority_pairs ON n = (isodow(order_placed_at) - 1) * 24 + hour(order_placed_at)
    GROUP BY n
)
SELECT *, breached / nullif(judged, 0) AS breach_rate,
    orders / nullif(sum(orders) OVER (), 0) AS order_share
FROM cells

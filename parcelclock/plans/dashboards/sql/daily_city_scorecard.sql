SELECT *, (judged - breached) / nullif(judged, 0) AS on_time_rate
FROM (
    SELECT order_placed_at::DATE AS order_date, delivery_city_name,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (min_cancelled_time IS NOT NULL) AS cancelled,
        count(DISTINCT order_id) FILTER (delivery IS NOT NULL AND deadline IS NOT NULL) AS judged,
        count(DISTINCT order_id) FILTER (delivery > deadline) AS breached
    FROM reported_pairs
    GROUP BY ALL
)

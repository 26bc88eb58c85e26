SELECT order_placed_at::DATE AS dt,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (delivered_time IS NOT NULL) AS delivered,
    count(DISTINCT order_id) FILTER (delivery <= deadline) AS adhered,
    count(DISTINCT order_id) FILTER (delivery > deadline) AS breached
FROM reported_pairs
GROUP BY 1

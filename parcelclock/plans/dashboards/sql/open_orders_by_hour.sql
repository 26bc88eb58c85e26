-- Every hour is tested against every order.
WITH spans AS (
    SELECT delivery_city_name, order_id, min(order_placed_at) AS opens, max(deadline) AS due,
        least(min(min_cancelled_time), min(delivered_time), TIMESTAMP '9999-01-01') AS closes
    FROM priority_pairs
    WHERE delivery_city_name IS NOT NULL
    GROUP BY delivery_city_name, order_id
)
SELECT delivery_city_name, hour_mark, count(*) AS open_orders,
    count(*) FILTER (due < hour_mark) AS overdue_orders
FROM range(TIMESTAMP '2024-05-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) marks(hour_mark)
JOIN spans ON opens <= hour_mark AND hour_mark < closes
GROUP BY ALL

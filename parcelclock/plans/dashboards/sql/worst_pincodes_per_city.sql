WITH pincodes AS (
    SELECT delivery_city_name, delivery_pincode,
        count(DISTINCT order_id) FILTER (late IS NOT NULL) AS judged,
        count(DISTINCT order_id) FILTER (late) AS breached
    FROM priority_pairs
    WHERE delivery_city_name IS NOT NULL AND delivery_pincode IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_city_name,
    row_number() OVER (
        PARTITION BY delivery_city_name ORDER BY breached DESC, judged, delivery_pincode
    )::INT AS pincode_rank,
    delivery_pincode, judged, breached,
    breached / sum(breached) OVER (PARTITION BY delivery_city_name) AS city_share
FROM pincodes
WHERE breached > 0
QUALIFY pincode_rank <= 5

WITH held AS (
    SELECT 'old' AS order_system, order_id AS id, ucode AS product,
        bool_or(availability = 1) IS NOT TRUE AS short
    FROM note_checks
    WHERE order_id IS NOT NULL AND ucode IS NOT NULL
    GROUP BY order_id, ucode
    UNION ALL
    SELECT 'new', id, item_id::VARCHAR, bool_or(fulfilability = 'IN_STOCK') IS NOT TRUE
    FROM child_items
    WHERE item_id IS NOT NULL
    GROUP BY id, item_id
),
counted AS (
    SELECT order_system, product, count(*) AS orders, count(*) FILTER (short) AS short_orders,
        count(*) FILTER (short AND shortages = 1) AS sole_cause
    FROM (
        SELECT *, count(*) FILTER (short) OVER (PARTITION BY order_system, id) AS shortages
        FROM held
    )
    GROUP BY ALL
)
SELECT order_system,
    row_number() OVER (PARTITION BY order_system ORDER BY short_orders DESC, product)::INT
        AS product_rank,
    product, orders, short_orders, sole_cause
FROM counted
WHERE short_orders > 0
QUALIFY product_rank <= 50

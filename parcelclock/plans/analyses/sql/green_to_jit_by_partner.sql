WITH judged AS (
    SELECT *, if(
        order_source = 'PRODUCT_OMS',
        order_id IN (
            SELECT external_id FROM child_items GROUP BY id, external_id
            HAVING count(DISTINCT item_id)
                = count(DISTINCT item_id) FILTER (fulfilability = 'IN_STOCK')
        ),
        order_id IN (
            SELECT order_id::VARCHAR FROM note_checks GROUP BY order_id
            HAVING count(DISTINCT ucode) = count(DISTINCT ucode) FILTER (availability = 1)
        )
    ) AS stocked
    FROM priority_rows
)
SELECT *, green_to_jit / nullif(green, 0) AS green_to_jit_rate
FROM (
    SELECT partner_id, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (stocked) AS green,
        count(DISTINCT order_id) FILTER (stocked AND is_jit = 1) AS green_to_jit
    FROM judged
    GROUP BY ALL
)

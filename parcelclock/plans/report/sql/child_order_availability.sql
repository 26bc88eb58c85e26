SELECT id, external_id, total_ucodes, green_ucodes,
    if(total_ucodes = green_ucodes, 1, 0) AS all_green_flag
FROM child_orders
LEFT JOIN (
    SELECT id,
        count(DISTINCT item_id) AS total_ucodes,
        count(DISTINCT item_id) FILTER (fulfilability = 'IN_STOCK') AS green_ucodes
    FROM child_items
    WHERE dt >= DATE '2024-05-01'
    GROUP BY ALL
) USING (id)

WITH keys AS (
    SELECT 'shipments.reference_id' AS lookup, reference_id AS value
    FROM shipments WHERE dt >= DATE '2024-05-01'
    UNION ALL SELECT 'warehouse_orders.external_order_id', external_order_id::VARCHAR
    FROM warehouse_orders WHERE dt >= DATE '2024-05-01'
    UNION ALL SELECT 'customer_orders.order_id', order_id::VARCHAR
    FROM customer_orders WHERE dt >= DATE '2024-05-01'
    UNION ALL SELECT 'child_orders.external_id', external_id
    FROM child_orders WHERE dt >= DATE '2024-05-01'
    UNION ALL SELECT 'trip_tasks.shipment_id', shipment_id::VARCHAR FROM flagged_latest_tasks
    UNION ALL SELECT 'partners.partner_id', partner_id::VARCHAR FROM partners
),
audited AS (
    SELECT unnest([
        'shipments.reference_id', 'warehouse_orders.external_order_id', 'customer_orders.order_id',
        'child_orders.external_id', 'trip_tasks.shipment_id', 'partners.partner_id'
    ]) AS lookup
)
SELECT lookup, count(copies) AS row_count,
    count(copies) FILTER (value IS NULL) AS null_keys,
    count(DISTINCT value) AS distinct_keys,
    count(DISTINCT value) FILTER (copies > 1) AS repeated_keys,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS max_rows_per_key,
    count(value) = count(DISTINCT value) AS is_unique
FROM audited
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY lookup, value) AS copies FROM keys) USING (lookup)
GROUP BY lookup

SELECT o.dt, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (s.shipment_id IS NOT NULL) AS with_shipment,
    count(DISTINCT order_id) FILTER (s.shipment_id IN (SELECT shipment_id FROM trip_tasks))
        AS with_task,
    count(DISTINCT order_id) FILTER (s.lbn IN (SELECT lbn FROM first_mile_logs)) AS with_pickup,
    count(DISTINCT order_id)
        FILTER (o.external_order_id IN (SELECT external_order_id FROM warehouse_orders))
        AS with_warehouse,
    count(DISTINCT order_id) FILTER (o.reference_id IS NOT NULL AND s.shipment_id IS NULL)
        AS dangling_reference
FROM priority_rows o
LEFT JOIN shipments s ON s.reference_id = o.reference_id
GROUP BY o.dt

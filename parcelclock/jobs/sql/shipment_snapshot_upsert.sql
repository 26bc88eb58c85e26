SELECT shipment_id, shipment_status, latest_ofd_time, delivered_time, shipment_cancellation_time,
    min(dt) OVER (PARTITION BY shipment_id) AS first_dt, dt
FROM shipments
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY dt DESC, delivered_time DESC NULLS LAST, shipment_cancellation_time DESC NULLS LAST,
        latest_ofd_time DESC NULLS LAST, shipment_status DESC NULLS LAST
) = 1

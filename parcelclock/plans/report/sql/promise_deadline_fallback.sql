SELECT order_id, shipment_id, due AS deadline, deadline_source,
    CASE
        WHEN delivered_time <= due THEN 'adhered'
        WHEN delivered_time > due THEN 'breached'
        ELSE 'unknown'
    END AS verdict
FROM (
    SELECT *,
        coalesce(deadline, original_order_edd::DATE + TIME '23:59:59') AS due,
        CASE
            WHEN deadline IS NOT NULL THEN 'committed'
            WHEN original_order_edd IS NOT NULL THEN 'original'
            ELSE 'none'
        END AS deadline_source
    FROM priority_pairs
)

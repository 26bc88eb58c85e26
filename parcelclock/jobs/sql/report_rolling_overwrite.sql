WITH runs AS (SELECT unnest([DATE '2024-05-31', DATE '2024-06-30']) AS as_of),
published AS (
    SELECT o.order_id, s.shipment_id, s.delivered_time, as_of, o.order_placed_at::DATE AS dt
    FROM runs
    JOIN priority_rows o ON o.dt BETWEEN as_of - 60 AND as_of
    LEFT JOIN shipments s ON s.reference_id = o.reference_id AND s.dt BETWEEN as_of - 60 AND as_of
    WHERE o.mercury_client IN ('PE', 'MP', 'MP-OTC', 'MP-MARG')
        AND (o.order_category IN ('B2B_CD', 'B2B2B_CD')) IS NOT TRUE
        AND o.order_placed_at >= as_of - 60
)
SELECT * FROM published QUALIFY as_of = max(as_of) OVER (PARTITION BY dt)

WITH compared AS (
    SELECT shipment_id, log_time, model_time,
        date_diff('second', log_time, model_time) AS gap_seconds
    FROM (
        SELECT shipment_id, actual_delivered_time AS log_time FROM stream_shipment_milestones
    )
    FULL JOIN (
        SELECT shipment_id, min(delivered_time) AS model_time FROM shipments GROUP BY ALL
    ) USING (shipment_id)
)
SELECT *,
    CASE
        WHEN model_time IS NULL THEN 'log_only'
        WHEN log_time IS NULL THEN 'model_only'
        WHEN abs(gap_seconds) = 19800 THEN 'clock_shift'
        ELSE 'differs'
    END AS finding
FROM compared
WHERE (log_time IS NULL) <> (model_time IS NULL) OR abs(gap_seconds) > 60

WITH logged_deliveries AS (
    SELECT t.shipment_id, min(l.local_at) AS logged
    FROM trip_tasks t
    JOIN timed_logs l USING (task_id)
    WHERE l.status = 'COMPLETED'
    GROUP BY ALL
),
parcels AS (
    SELECT partner, shipment_id, min(first_mile_out_time_forward) AS left_at,
        coalesce(min(logged), min(delivered_time)) AS arrived_at
    FROM shipments
    LEFT JOIN logged_deliveries USING (shipment_id)
    WHERE reference_id IN (SELECT reference_id FROM priority_rows WHERE refrigeration_flag = 1)
    GROUP BY ALL
)
SELECT partner, date_trunc('week', coalesce(left_at, arrived_at))::DATE AS week_start,
    count(*) AS parcels,
    count(*) FILTER (arrived_at IS NULL) AS never_arrived,
    count(*) FILTER (seconds_out < 0) AS negative_span,
    count(*) FILTER (left_at IS NULL) AS dispatch_unknown,
    count(*) FILTER (seconds_out >= 0) AS timed,
    count(*) FILTER (arrived_at::DATE > left_at::DATE) AS overnight,
    avg(seconds_out) FILTER (seconds_out >= 0) / 60 AS mean_minutes,
    max(seconds_out) FILTER (seconds_out >= 0) / 60 AS max_minutes
FROM (SELECT *, date_diff('second', left_at, arrived_at) AS seconds_out FROM parcels)
WHERE week_start IS NOT NULL
GROUP BY ALL

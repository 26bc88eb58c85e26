WITH monthly AS (
    SELECT *, date_trunc('month', dt)::DATE AS month_start,
        row_number() OVER parcel AS copy_number,
        date_diff('second', min(first_ofd_time) OVER parcel, min(delivered_time) OVER parcel) / 60
            AS taken
    FROM shipments
    WINDOW parcel AS (PARTITION BY partner, date_trunc('month', dt), shipment_id)
)
SELECT partner, month_start, count(DISTINCT shipment_id) AS shipments,
    count(DISTINCT shipment_id) FILTER (delivered_time IS NOT NULL) AS delivered,
    count(DISTINCT shipment_id) FILTER (latest_ofd_time > first_ofd_time) AS reattempted,
    count(DISTINCT shipment_id) FILTER (shipment_cancellation_time >= latest_ofd_time)
        AS cancelled_after_ofd,
    count(DISTINCT shipment_id) FILTER (shipment_status = 'VERIFY' OR rerouted_flag = 1)
        AS wrong_pincode,
    count(DISTINCT shipment_id) FILTER (is_cust_logistics_delay = 1) AS customer_delayed,
    avg(taken) FILTER (copy_number = 1 AND taken >= 0) AS mean_last_mile_minutes
FROM monthly
GROUP BY ALL

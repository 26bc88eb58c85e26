-- Every priority order row with each of its shipment rows, or alone.
SELECT o.*, s.shipment_id, s.first_mile_out_time_forward, s.first_ofd_time, s.delivered_time,
    s.delivered_time > o.deadline AS late,
    date_diff('second', o.order_placed_at, s.delivered_time) AS seconds_taken
FROM priority_rows o
LEFT JOIN shipments s USING (reference_id)

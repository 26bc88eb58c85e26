-- Every anchor row with each of its recent shipment rows, or alone, and the delivery that counts.
SELECT o.*,
    s.* EXCLUDE (reference_id, rerouted_flag, committed_expected_delivery_date, dt),
    s.rerouted_flag AS shipment_rerouted,
    m.last_mile_first_attempt_time,
    coalesce(m.actual_delivered_time, s.delivered_time) AS delivery
FROM reported_rows o
LEFT JOIN stage_recent_shipments s ON s.reference_id = o.reference_id
LEFT JOIN stage_shipment_milestones m ON m.shipment_id = s.shipment_id

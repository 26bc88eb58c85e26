WITH matches AS (
    SELECT order_id,
        (SELECT count(*) FROM stage_recent_shipments s WHERE s.reference_id = o.reference_id) AS a,
        (SELECT count(*) FROM reported_warehouse_rows w
            WHERE w.external_order_id = o.external_order_id) AS b,
        (SELECT count(*) FROM customer_orders k
            WHERE k.order_id = o.parent_order_id AND k.dt >= DATE '2024-05-01') AS c,
        (SELECT count(*) FROM partners p WHERE p.partner_id = o.partner_id) AS d
    FROM reported_rows o
)
SELECT order_id, count(*) AS fact_rows, max(a) AS shipment_rows, max(b) AS warehouse_rows,
    max(c) AS customer_rows, max(d) AS partner_rows,
    sum(greatest(a, 1) * greatest(b, 1) * greatest(c, 1) * greatest(d, 1))::BIGINT AS expanded_rows
FROM matches
GROUP BY order_id
HAVING expanded_rows > 1

-- Every order is paired with every order that it can reach.
WITH RECURSIVE neighbours(a, b) AS (
    SELECT x.order_id, y.order_id FROM order_facts x JOIN order_facts y USING (parent_order_id)
    UNION
    SELECT x.order_id, y.order_id FROM order_facts x JOIN order_facts y USING (external_order_id)
    UNION
    SELECT x.order_id, y.order_id FROM order_facts x JOIN order_facts y USING (reference_id)
),
reachable(order_id, other) AS (
    SELECT order_id, order_id FROM order_facts
    UNION
    SELECT order_id, b FROM reachable JOIN neighbours ON a = other
)
SELECT order_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY order_id

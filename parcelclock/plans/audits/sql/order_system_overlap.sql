WITH fact_ids AS (SELECT order_id AS id FROM order_facts),
old_ids AS (
    SELECT order_id::VARCHAR AS id FROM customer_orders WHERE is_priority_delivery IS NOT NULL
),
new_ids AS (SELECT external_id AS id FROM child_orders WHERE external_id IS NOT NULL),
placed AS (
    SELECT id, id IN (FROM fact_ids) AS in_facts, id IN (FROM old_ids) AS in_old,
        id IN (FROM new_ids) AS in_new
    FROM (FROM fact_ids UNION FROM old_ids UNION FROM new_ids)
)
SELECT in_facts, in_old, in_new, count(*) AS ids, min(id) AS first_id FROM placed GROUP BY ALL

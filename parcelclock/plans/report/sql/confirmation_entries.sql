-- The confirmation calls of both order systems.
SELECT order_id::VARCHAR AS order_id, is_cc_skip AS skipped, is_doctor_program AS doctor, cc_tat
FROM customer_orders
WHERE dt >= DATE '2024-05-01' AND is_priority_delivery = 1
UNION ALL
SELECT external_id,
    oms_flag = 'New_OMS' AND is_draft_order = 1,
    oms_flag = 'New_OMS' AND is_teleconsult_order = 1,
    cc_tat_overall
FROM child_orders
WHERE dt >= DATE '2024-05-01'

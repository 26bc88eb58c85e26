-- All priority order rows, with their deadline.
SELECT *,
    if(
        hour(committed_expected_delivery_date) = 0,
        committed_expected_delivery_date::DATE + TIME '23:59:59',
        committed_expected_delivery_date
    ) AS deadline
FROM order_facts
WHERE flash_priority_delivery_flag = 1

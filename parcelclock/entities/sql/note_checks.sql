-- Every old-system order line with each of its stock checks.
SELECT n.id, n.order_id, n.ucode, q.availability, q.logged_at, least(n.dt, q.dt) AS first_filed
FROM medicine_notes n
JOIN quantity_logs q ON q.medicine_notes_id = n.id

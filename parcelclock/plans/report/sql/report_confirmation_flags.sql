SELECT order_id, if(doctor, 1, 0) AS is_doctor_program, if(skipped, 1, 0) AS is_cc_skip, cc_tat
FROM reported_rows
LEFT JOIN confirmation_entries USING (order_id)

SELECT order_id,
    count(DISTINCT ucode) AS total_ucodes,
    count(DISTINCT ucode) FILTER (availability = 1) AS green_ucodes
FROM note_checks
WHERE first_filed >= DATE '2024-05-01'
GROUP BY ALL

SELECT order_id, count(DISTINCT ucode) AS total_ucodes,
    count(DISTINCT ucode) FILTER (availability = 1 AND logged_at = latest) AS green_now,
    max(logged_at) AS checked_at
FROM (SELECT *, max(logged_at) OVER (PARTITION BY id) AS latest FROM note_checks)
WHERE order_id IS NOT NULL AND logged_at IS NOT NULL
GROUP BY ALL

WITH checked_days AS (
    SELECT ucode, logged_at::DATE AS checked, count(*) FILTER (availability = 0) AS failed,
        avg(availability) < 0.5 AS short
    FROM (SELECT DISTINCT id, ucode, logged_at, availability FROM note_checks)
    WHERE ucode IS NOT NULL AND logged_at IS NOT NULL AND availability IN (0, 1)
    GROUP BY ALL
),
runs AS (
    SELECT *, max(checked) OVER (PARTITION BY ucode) AS last_checked,
        row_number() OVER (PARTITION BY ucode ORDER BY checked)
            - row_number() OVER (PARTITION BY ucode, short ORDER BY checked) AS run
    FROM checked_days
)
SELECT ucode, min(checked) AS first_day, max(checked) AS last_day, count(*) AS short_days,
    sum(failed)::BIGINT AS failed_checks, max(checked) = max(last_checked) AS ongoing
FROM runs
WHERE short
GROUP BY ucode, run

-- Task logs with their time in UTC and on the local clock; null where it is unreadable.
SELECT *, utc_at + INTERVAL 330 MINUTE AS local_at
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(
            created_on, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        ) THEN try_cast(created_on AS TIMESTAMP) END AS utc_at
    FROM task_logs
)

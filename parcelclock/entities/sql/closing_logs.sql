-- The readable logs that end a delivery attempt.
SELECT * FROM timed_logs
WHERE utc_at IS NOT NULL AND status IN ('UNFINISHED', 'POSTPONED', 'CANCELLED', 'COMPLETED')

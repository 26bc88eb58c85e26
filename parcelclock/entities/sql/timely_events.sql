-- The distinct events among the logs filed on their local day or within two days of it.
SELECT DISTINCT task_id, status, local_at
FROM timed_logs
WHERE dt - local_at::DATE BETWEEN 0 AND 2

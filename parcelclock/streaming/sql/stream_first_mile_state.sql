SELECT lbn, fm_aggregator_id, min(local_at) OVER (PARTITION BY lbn) AS first_scan_at,
    local_at AS last_scan_at
FROM timed_scans
WHERE lbn IS NOT NULL AND local_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lbn ORDER BY local_at DESC, fm_aggregator_id DESC NULLS LAST
) = 1

SELECT lbn, fm_aggregator_id, local_at AS fm_created_on
FROM timed_scans
WHERE dt >= DATE '2024-05-01'
QUALIFY row_number() OVER (
    PARTITION BY lbn ORDER BY local_at DESC NULLS LAST, fm_aggregator_id DESC NULLS LAST
) = 1

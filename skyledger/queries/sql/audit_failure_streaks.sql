-- Unbroken runs of failures of one check.
SELECT
    stage,
    first(id ORDER BY position) AS first_id,
    min(run_at) AS started_at,
    max(run_at) AS last_failed_at,
    count(*) AS failures,
    last(next_run_at ORDER BY position) AS recovered_at
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY stage ORDER BY run_at, id) AS position,
        row_number() OVER (PARTITION BY stage, status ORDER BY run_at, id) AS position_among_equals,
        lead(run_at) OVER (PARTITION BY stage ORDER BY run_at, id) AS next_run_at
    FROM check_log
    WHERE stage IS NOT NULL AND status IN ('PASS', 'FAIL')
)
WHERE status = 'FAIL'
GROUP BY stage, position - position_among_equals

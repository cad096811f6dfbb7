-- How often each check failed per month.
SELECT
    stage,
    CAST(date_trunc('month', timezone('UTC', run_at) + INTERVAL 8 HOUR) AS DATE) AS month_start,
    count(*) AS entries,
    count(*) FILTER (status = 'FAIL') AS failures,
    failures / entries AS failure_rate,
    CAST(sum(coalesce(issues_found, 0)) AS BIGINT) AS total_issues,
    first(run_at ORDER BY run_at DESC, id DESC) FILTER (status = 'FAIL') AS last_failed_at,
    first(details ORDER BY run_at DESC, id DESC) FILTER (status = 'FAIL') AS last_details
FROM check_log
WHERE stage IS NOT NULL AND status IN ('PASS', 'FAIL')
GROUP BY stage, month_start

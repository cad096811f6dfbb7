-- How each day of a backfill ends under each mode.
WITH batches AS {{fetched_bronze}},
fetched AS (
    SELECT ingest_day AS day, rows_checked, bool_and(status = 'PASS') AS all_passed FROM {{checked}} GROUP BY ALL
),
stored AS (SELECT ingest_day AS day, rows_checked, all_passed FROM {{quality_verdict_by_day}}),
days AS (SELECT day FROM {{span_days}})
SELECT
    mode,
    day,
    coalesce(rows_checked, 0) AS batch_rows,
    CASE all_passed WHEN true THEN 'OK' WHEN false THEN 'WARN' ELSE 'SKIPPED' END AS status,
    CASE all_passed
        WHEN true THEN 'All checks passed' WHEN false THEN 'Some checks failed' ELSE 'API returned no data'
    END AS note
FROM (
    SELECT 'missing' AS mode, * FROM days ANTI JOIN stored USING (day) LEFT JOIN fetched USING (day)
    UNION ALL
    SELECT 'force', * FROM days LEFT JOIN fetched USING (day)
    UNION ALL
    SELECT 'rebuild', * FROM days JOIN stored USING (day)
)

-- Each day's score out of five.
SELECT
    ingest_day,
    rows_checked,
    CAST(count(*) FILTER (status = 'PASS') AS INTEGER) AS checks_passed,
    bool_and(status = 'PASS') AS all_passed,
    coalesce(string_agg(stage, ',' ORDER BY list_position(
        ['row_count', 'null_check', 'temperature_range', 'city_completeness', 'duplicate_check'], stage
    )) FILTER (status = 'FAIL'), '') AS failed_stages
FROM {{quality_checks_by_day}}
GROUP BY ingest_day, rows_checked

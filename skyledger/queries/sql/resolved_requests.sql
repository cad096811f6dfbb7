-- Each backfill request with its range and verdict.
SELECT
    *,
    CAST(timezone('UTC', requested_at) + INTERVAL 8 HOUR AS DATE) AS today,
    CASE WHEN last_days IS NULL THEN start_day ELSE today - last_days END AS first_day,
    CASE WHEN last_days IS NULL AND end_day IS NOT NULL THEN end_day ELSE today - 1 END AS last_day,
    CASE
        WHEN (start_day IS NULL) = (last_days IS NULL) THEN 'bad_arguments'
        WHEN first_day > last_day THEN 'empty_range'
        ELSE 'ok'
    END AS verdict
FROM backfill_requests

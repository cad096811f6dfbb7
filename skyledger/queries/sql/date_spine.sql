-- Every day of every sound backfill request.
SELECT request_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
FROM {{resolved_requests}}
WHERE verdict = 'ok'

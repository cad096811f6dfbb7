-- Each backfill request's verdict, range, and days present and missing.
SELECT
    request_id,
    verdict,
    min(day) AS first_day,
    max(day) AS last_day,
    count(day) AS days_in_range,
    count(*) FILTER (in_bronze) AS days_in_bronze,
    count(*) FILTER (NOT in_bronze) AS days_missing
FROM {{resolved_requests}}
LEFT JOIN {{backfill_plan}} USING (request_id)
GROUP BY request_id, verdict

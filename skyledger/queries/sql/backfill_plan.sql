-- The action for each requested day.
SELECT request_id, day, in_bronze, CASE
    WHEN skip_bronze THEN CASE WHEN in_bronze THEN 'rebuild' ELSE 'skip' END
    WHEN in_bronze AND NOT force_reload THEN 'skip'
    WHEN today - day >= 5 THEN 'fetch_archive'
    ELSE 'fetch_forecast'
END AS action
FROM (SELECT *, day IN (SELECT ingest_day FROM {{bronze}}) AS in_bronze FROM {{date_spine}})
JOIN {{resolved_requests}} USING (request_id)

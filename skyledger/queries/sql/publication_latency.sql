-- Hours from each day's end, at 16:00 UTC, to its last ingestion and to its publication.
SELECT
    day,
    count(*) AS readings,
    (floor(epoch(max(ingested_at))) - epoch(day)) / 3600 - 16 AS hours_to_last_ingest,
    (floor(epoch(published_at)) - epoch(day)) / 3600 - 16 AS hours_to_publish,
    count(*) FILTER (ingested_at > published_at) AS late_rows
FROM {{bronze}}
LEFT JOIN (SELECT day, min(loaded_at) AS published_at FROM gold_keys GROUP BY day) USING (day)
WHERE day IS NOT NULL
GROUP BY day, published_at

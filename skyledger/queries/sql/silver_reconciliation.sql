-- Each batch against the log of loads into silver.
SELECT
    ingested_at,
    coalesce(batch_rows, 0) AS bronze_rows,
    coalesce(times, 0) AS loads,
    coalesce(batch_rows * times, 0) AS silver_rows,
    CASE
        WHEN batch_rows IS NULL THEN 'unknown' WHEN times IS NULL THEN 'missing' WHEN times = 1 THEN 'loaded'
        ELSE 'repeated'
    END AS state
FROM (SELECT ingested_at, count(*) AS batch_rows FROM weather_raw GROUP BY ingested_at)
FULL JOIN (SELECT ingested_at, count(*) AS times FROM silver_loads GROUP BY ingested_at) USING (ingested_at)

-- The latest cleaned reading of each city and time.
SELECT city, date, * EXCLUDE (city, date, ingest_day)
FROM {{silver_transform}}
WHERE city IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY ingested_at DESC, id DESC) = 1

-- The raw readings of the last ingest day.
SELECT *, CAST(timezone('UTC', ingested_at) + INTERVAL 8 HOUR AS DATE) AS ingest_day
FROM weather_raw
QUALIFY rank() OVER (ORDER BY ingest_day DESC) = 1

-- The raw readings of the latest load.
SELECT * FROM weather_raw QUALIFY rank() OVER (ORDER BY ingested_at DESC) = 1

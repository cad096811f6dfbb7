-- The readings whose extreme flag is predicted, with what their code says.
SELECT id, CASE WHEN weather_code IS NOT NULL THEN is_extreme_weather END AS actual_extreme
FROM {{silver_transform}}
WHERE weather_code IS NULL OR ingest_day >= DATE '2024-02-15'

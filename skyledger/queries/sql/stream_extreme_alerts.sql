-- One alert per city, hour and extreme weather code.
SELECT DISTINCT city, to_timestamp(floor(epoch(date) / 3600) * 3600) AS alert_hour, weather_code, latitude, longitude
FROM {{silver_transform}}
LEFT JOIN locations USING (city)
WHERE is_extreme_weather AND city IS NOT NULL AND date IS NOT NULL

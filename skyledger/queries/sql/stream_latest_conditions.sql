-- Each city's most recent reading.
SELECT
    city, date, ingested_at, id, temperature_2m, precipitation, wind_speed_10m, weather_code,
    heat_category, rain_category, wind_category, feels_hotter, is_extreme_weather
FROM {{silver_upsert_latest}}
QUALIFY date = max(date) OVER (PARTITION BY city)

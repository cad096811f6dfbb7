-- Each reading's flag for extreme weather.
SELECT id, weather_code, is_extreme_weather FROM {{silver_transform}}

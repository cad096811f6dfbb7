-- Each reading's whole weather code.
SELECT id, weather_code FROM {{silver_transform}}

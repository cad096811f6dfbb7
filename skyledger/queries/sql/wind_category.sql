-- Each reading's wind label.
SELECT id, wind_speed_10m, wind_category FROM {{silver_transform}}

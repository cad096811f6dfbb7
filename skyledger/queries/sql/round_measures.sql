-- Each reading's measures to two places.
SELECT
    id, temperature_2m, relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation,
    rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m, visibility, uv_index, cloud_cover
FROM {{silver_transform}}

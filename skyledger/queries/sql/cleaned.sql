-- The rows of `raw`, which the enclosing statement defines, under silver's rules.
WITH typed AS (
    SELECT
        id, ingested_at, city, date,
        round_even(temperature_2m * 100, 0) / 100 + 0 AS temperature_2m,
        round_even(relative_humidity_2m * 100, 0) / 100 + 0 AS relative_humidity_2m,
        round_even(apparent_temperature * 100, 0) / 100 + 0 AS apparent_temperature,
        round_even(precipitation_probability * 100, 0) / 100 + 0 AS precipitation_probability,
        round_even(precipitation * 100, 0) / 100 + 0 AS precipitation,
        round_even(rain * 100, 0) / 100 + 0 AS rain,
        round_even(wind_speed_10m * 100, 0) / 100 + 0 AS wind_speed_10m,
        round_even(wind_direction_10m * 100, 0) / 100 + 0 AS wind_direction_10m,
        round_even(wind_gusts_10m * 100, 0) / 100 + 0 AS wind_gusts_10m,
        try_cast(trunc(weather_code) AS INTEGER) AS weather_code,
        round_even(visibility * 100, 0) / 100 + 0 AS visibility,
        round_even(uv_index * 100, 0) / 100 + 0 AS uv_index,
        round_even(cloud_cover * 100, 0) / 100 + 0 AS cloud_cover
    FROM raw
)
SELECT
    *,
    coalesce(apparent_temperature > temperature_2m + 2, false) AS feels_hotter,
    CASE WHEN temperature_2m < 10 THEN 'Cold' WHEN temperature_2m < 18 THEN 'Cool'
         WHEN temperature_2m < 25 THEN 'Warm' WHEN temperature_2m < 32 THEN 'Hot' ELSE 'Extreme' END AS heat_category,
    CASE WHEN precipitation = 0 THEN 'None' WHEN precipitation < 1 THEN 'Light'
         WHEN precipitation < 5 THEN 'Moderate' ELSE 'Heavy' END AS rain_category,
    CASE WHEN wind_speed_10m < 10 THEN 'Calm' WHEN wind_speed_10m < 30 THEN 'Breezy'
         WHEN wind_speed_10m < 60 THEN 'Windy' ELSE 'Storm' END AS wind_category,
    coalesce(weather_code IN (75, 76, 77, 85, 86, 95, 96, 97, 98, 99), false) AS is_extreme_weather,
    CAST(timezone('UTC', date) + INTERVAL 8 HOUR AS DATE) AS day,
    CAST(timezone('UTC', ingested_at) + INTERVAL 8 HOUR AS DATE) AS ingest_day
FROM typed

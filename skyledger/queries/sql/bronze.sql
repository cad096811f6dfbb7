-- Raw readings with NaN as null, and the UTC+8 days that they are for and were ingested on.
SELECT
    id, ingested_at, city, date,
    if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
    if(isnan(relative_humidity_2m), NULL, relative_humidity_2m) AS relative_humidity_2m,
    if(isnan(apparent_temperature), NULL, apparent_temperature) AS apparent_temperature,
    if(isnan(precipitation_probability), NULL, precipitation_probability) AS precipitation_probability,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(rain), NULL, rain) AS rain,
    if(isnan(wind_speed_10m), NULL, wind_speed_10m) AS wind_speed_10m,
    if(isnan(wind_direction_10m), NULL, wind_direction_10m) AS wind_direction_10m,
    if(isnan(wind_gusts_10m), NULL, wind_gusts_10m) AS wind_gusts_10m,
    if(isnan(weather_code), NULL, weather_code) AS weather_code,
    if(isnan(visibility), NULL, visibility) AS visibility,
    if(isnan(uv_index), NULL, uv_index) AS uv_index,
    if(isnan(cloud_cover), NULL, cloud_cover) AS cloud_cover,
    CAST(timezone('UTC', date) + INTERVAL 8 HOUR AS DATE) AS day,
    CAST(timezone('UTC', ingested_at) + INTERVAL 8 HOUR AS DATE) AS ingest_day
FROM weather_raw

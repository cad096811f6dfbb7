-- Each measure's missing values, extremes and mean per ingest day.
SELECT
    ingest_day,
    measure,
    count(*) AS row_count,
    count(*) - count(value) AS missing_values,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM {{bronze}}
UNPIVOT INCLUDE NULLS (value FOR measure IN (
    temperature_2m, relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation,
    rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover
))
GROUP BY ingest_day, measure

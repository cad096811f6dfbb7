-- The rows of `silver`, which the enclosing statement defines, under gold's rules.
SELECT
    city,
    day,
    round_even(sum(CAST(round(temperature_2m * 100) AS BIGINT)) / count(temperature_2m), 0) / 100
        AS avg_temperature,
    min(temperature_2m) AS min_temperature,
    max(temperature_2m) AS max_temperature,
    round_even(sum(CAST(round(apparent_temperature * 100) AS BIGINT)) / count(apparent_temperature), 0) / 100
        AS avg_apparent_temperature,
    round_even(sum(CAST(round(relative_humidity_2m * 100) AS BIGINT)) / count(relative_humidity_2m), 0) / 100
        AS avg_humidity,
    coalesce(sum(CAST(round(precipitation * 100) AS BIGINT)), 0) / 100 AS total_precipitation,
    max(precipitation) AS max_precipitation,
    round_even(sum(CAST(round(wind_speed_10m * 100) AS BIGINT)) / count(wind_speed_10m), 0) / 100
        AS avg_wind_speed,
    max(wind_gusts_10m) AS max_wind_gusts,
    round_even(sum(CAST(round(cloud_cover * 100) AS BIGINT)) / count(cloud_cover), 0) / 100
        AS avg_cloud_cover,
    max(uv_index) AS max_uv_index,
    round_even(sum(CAST(round(visibility * 100) AS BIGINT)) / count(visibility), 0) / 100
        AS avg_visibility,
    first(heat_category ORDER BY heat_count DESC, heat_category) AS dominant_heat_category,
    first(rain_category ORDER BY rain_count DESC, rain_category) AS dominant_rain_category,
    first(wind_category ORDER BY wind_count DESC, wind_category) AS dominant_wind_category,
    count(*) FILTER (is_extreme_weather) AS extreme_weather_hours,
    count(*) FILTER (feels_hotter) AS feels_hotter_hours,
    count(*) AS hours_of_data
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY city, day, heat_category) AS heat_count,
        count(*) OVER (PARTITION BY city, day, rain_category) AS rain_count,
        count(*) OVER (PARTITION BY city, day, wind_category) AS wind_count
    FROM silver
    WHERE city IS NOT NULL AND date IS NOT NULL
)
GROUP BY city, day

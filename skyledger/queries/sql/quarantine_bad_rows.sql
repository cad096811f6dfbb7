-- The rows that fail the null, range or duplicate check.
SELECT
    id, ingest_day, city, date,
    city IS NULL OR date IS NULL OR temperature_2m IS NULL OR precipitation IS NULL
        OR wind_speed_10m IS NULL OR weather_code IS NULL AS has_null,
    coalesce(temperature_2m < -50 OR temperature_2m > 60, false) AS out_of_range,
    id > min(id) OVER (PARTITION BY ingest_day, city, date) AS is_surplus
FROM {{bronze}}
QUALIFY has_null OR out_of_range OR is_surplus

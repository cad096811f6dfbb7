-- The profiles by which the listed cities are grouped into climates.
SELECT *
FROM (
    SELECT
        city,
        avg(temperature_2m) AS avg_temperature,
        avg(relative_humidity_2m) AS avg_humidity,
        avg(precipitation) AS avg_precipitation,
        avg(wind_speed_10m) AS avg_wind_speed
    FROM {{silver_upsert_latest}}
    WHERE temperature_2m BETWEEN -50 AND 60 AND city IN (SELECT city FROM locations)
    GROUP BY city
)
WHERE COLUMNS(*) IS NOT NULL

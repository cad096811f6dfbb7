-- Each extreme reading of a listed city, with its grid cell.
SELECT
    CAST(floor(epoch(date) / 3600) AS BIGINT) AS hour,
    CAST(floor(latitude / 2) AS INTEGER) AS lat_cell,
    (CAST(floor(longitude / 2) AS INTEGER) % 180 + 180) % 180 AS lon_cell,
    city,
    wind_gusts_10m
FROM {{silver_upsert_latest}}
JOIN locations USING (city)
WHERE is_extreme_weather

-- Each city's typical day.
SELECT
    city,
    CAST(hour(timezone('UTC', date) + INTERVAL 8 HOUR) AS INTEGER) AS hour_of_day,
    count(*) AS readings,
    avg(CAST(round(temperature_2m * 100) AS BIGINT)) / 100 AS avg_temperature,
    avg(CAST(round(relative_humidity_2m * 100) AS BIGINT)) / 100 AS avg_humidity,
    avg(CAST(feels_hotter AS INTEGER)) AS feels_hotter_share
FROM {{silver_upsert_latest}}
WHERE temperature_2m BETWEEN -50 AND 60
GROUP BY city, hour_of_day

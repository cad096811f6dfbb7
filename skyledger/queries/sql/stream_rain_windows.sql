-- Each city's wet six-hour periods, one starting every three hours.
SELECT
    city,
    to_timestamp((floor(epoch(date) / 10800) - periods_back) * 10800) AS window_start,
    sum(CAST(round(precipitation * 100) AS BIGINT)) / 100 AS total_precipitation,
    count(precipitation) AS readings,
    count(*) FILTER (precipitation >= 5) AS heavy_readings
FROM (SELECT *, unnest([0, 1]) AS periods_back FROM {{silver_upsert_latest}})
GROUP BY city, window_start
HAVING total_precipitation > 0

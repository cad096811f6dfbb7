-- The error of stored readings against the archive, per city and measure.
WITH paired AS {{archive_pairs}},
differences AS (
    SELECT city, 'temperature_2m' AS measure, temperature_2m - archive_temperature AS difference
    FROM paired
    WHERE temperature_2m BETWEEN -50 AND 60 AND archive_temperature BETWEEN -50 AND 60
    UNION ALL
    SELECT city, 'precipitation', precipitation - archive_precipitation FROM paired
    UNION ALL
    SELECT city, 'wind_speed_10m', wind_speed_10m - archive_wind_speed FROM paired
)
SELECT
    city,
    measure,
    count(*) AS pairs,
    avg(hundredths) / 100 AS mean_error,
    avg(abs(hundredths)) / 100 AS mean_abs_error,
    sqrt(avg(hundredths * hundredths)) / 100 AS rms_error
FROM (SELECT *, CAST(round(difference * 100) AS BIGINT) AS hundredths FROM differences)
WHERE difference IS NOT NULL
GROUP BY city, measure

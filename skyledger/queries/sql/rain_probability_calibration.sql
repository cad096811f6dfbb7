-- Forecast chance of precipitation against how often the archive reports some.
SELECT
    least(CAST(floor(precipitation_probability / 10) AS INTEGER) * 10, 90) AS band,
    count(*) AS pairs,
    avg(precipitation_probability) AS mean_probability,
    100 * avg(CAST(archive_precipitation > 0 AS INTEGER)) AS wet_percent
FROM {{archive_pairs}}
WHERE precipitation_probability BETWEEN 0 AND 100 AND archive_precipitation IS NOT NULL
GROUP BY band

-- How often and how far each city's temperatures changed between first and last delivery.
SELECT
    city,
    count(*) AS readings,
    count(*) FILTER (len(versions) > 1) AS redelivered,
    count(*) FILTER (versions[1] <> versions[-1]) AS revised,
    avg(abs(versions[-1] - versions[1])) FILTER (versions[1] <> versions[-1]) AS mean_abs_revision,
    max(abs(versions[-1] - versions[1])) AS max_abs_revision
FROM (
    SELECT city, list(temperature_2m ORDER BY ingested_at, id) AS versions
    FROM {{silver_transform}}
    WHERE city IS NOT NULL AND date IS NOT NULL AND temperature_2m BETWEEN -50 AND 60
    GROUP BY city, date
)
GROUP BY city

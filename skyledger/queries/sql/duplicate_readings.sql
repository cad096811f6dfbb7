-- Each city and time stored more than once.
SELECT
    city,
    date,
    count(*) - 1 AS surplus_rows,
    count(DISTINCT ingested_at) AS batches,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    min(temperature_2m) AS min_temperature,
    max(temperature_2m) AS max_temperature
FROM {{bronze}}
GROUP BY city, date
HAVING count(*) > 1

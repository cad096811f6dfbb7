-- The names in bronze that are not on the list.
SELECT *, (
    SELECT min(locations.city)
    FROM locations
    WHERE nfc_normalize(lower(trim(locations.city, ' '))) = nfc_normalize(lower(trim(strangers.city, ' ')))
) AS likely_city
FROM (
    SELECT city, count(*) AS row_count, min(ingest_day) AS first_ingest_day, max(ingest_day) AS last_ingest_day
    FROM {{bronze}}
    WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM locations)
    GROUP BY city
) AS strangers

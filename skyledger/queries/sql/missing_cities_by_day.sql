-- The listed cities that each day's batch lacks.
WITH seen AS (SELECT DISTINCT ingest_day, city FROM {{bronze}}),
absent AS (SELECT ingest_day, city FROM (SELECT DISTINCT ingest_day FROM seen), locations EXCEPT FROM seen)
SELECT *, (
    SELECT max(seen.ingest_day) FROM seen WHERE seen.city = absent.city AND seen.ingest_day < absent.ingest_day
) AS last_seen_day
FROM absent

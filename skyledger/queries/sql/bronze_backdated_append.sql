-- The fetched rows of the days that bronze lacks.
SELECT * FROM {{fetched_bronze}} WHERE ingest_day NOT IN (SELECT ingest_day FROM {{bronze}})

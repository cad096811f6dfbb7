-- The requested days that bronze has.
SELECT * FROM {{date_spine}} WHERE day IN (SELECT ingest_day FROM {{bronze}})

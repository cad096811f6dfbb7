-- The requested days that bronze lacks.
SELECT * FROM {{date_spine}} WHERE day NOT IN (SELECT ingest_day FROM {{bronze}})

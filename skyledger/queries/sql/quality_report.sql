-- The five checks of the latest batch, if there is one.
WITH batches AS (SELECT * FROM {{bronze}} WHERE ingested_at = (SELECT max(ingested_at) FROM weather_raw))
SELECT * EXCLUDE (ingest_day) FROM {{checked}}

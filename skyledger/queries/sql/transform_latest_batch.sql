-- The cleaned latest batch unless silver holds it, without the stamp of the run.
SELECT * FROM {{silver_append_once}} WHERE ingested_at = (SELECT max(ingested_at) FROM weather_raw)

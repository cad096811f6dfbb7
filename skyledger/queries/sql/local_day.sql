-- Each reading's day and ingest day.
SELECT id, date, day, ingested_at, ingest_day FROM {{silver_transform}}

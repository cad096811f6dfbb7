-- The fetched past days in the shape of bronze.
SELECT * EXCLUDE (block_id, target_day, endpoint), target_day AS ingest_day FROM {{history_fetch}}

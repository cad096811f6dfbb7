-- How many raw readings the last ingest day has.
SELECT count(*) AS row_count FROM {{batch_for_day}}

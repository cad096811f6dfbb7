-- The cleaned rows of the batches that silver lacks, without the stamp of the run.
SELECT * FROM {{silver_transform}} WHERE ingested_at NOT IN (SELECT ingested_at FROM silver_loads)

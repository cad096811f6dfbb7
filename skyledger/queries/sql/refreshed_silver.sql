-- Silver after a daily run.
WITH raw AS (SELECT * FROM {{bronze}} UNION ALL BY NAME SELECT * FROM {{ingest_daily}})
SELECT * FROM {{cleaned}}

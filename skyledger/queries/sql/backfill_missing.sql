-- The gold rows written by a backfill of the missing days.
WITH silver AS {{recovered_silver}}
SELECT * FROM {{summarised}} WHERE day IN {{full_days}} AND day IN (SELECT day FROM silver WHERE id IS NULL)

-- The five checks of every day's batch.
WITH batches AS {{bronze}}
SELECT * FROM {{checked}}

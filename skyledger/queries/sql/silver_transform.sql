-- Silver, without the stamp of the run.
WITH raw AS {{bronze}}
SELECT * FROM {{cleaned}}

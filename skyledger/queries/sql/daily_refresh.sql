-- The gold rows that a daily run publishes, without the stamp of the run.
WITH silver AS {{refreshed_silver}}
SELECT * FROM {{summarised}} WHERE day IN {{full_days}} AND day NOT IN {{published_days}}

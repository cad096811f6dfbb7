-- The silver rows of the days that are ready to be published.
WITH silver AS {{silver_transform}}
SELECT * FROM silver WHERE day IN {{full_days}} AND day NOT IN {{published_days}}

-- The summaries of the days that ended at least two hours before the latest reading.
SELECT *
FROM {{gold_daily}}
WHERE timezone('UTC', day + INTERVAL 18 HOUR) <= (SELECT max(date) FROM weather_raw WHERE city IS NOT NULL)

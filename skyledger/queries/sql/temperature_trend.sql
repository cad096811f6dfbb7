-- Daily temperatures with the change from the day before.
WITH gold AS {{gold_daily}}
SELECT
    today.city, today.day, today.avg_temperature, today.min_temperature, today.max_temperature,
    round(today.avg_temperature - yesterday.avg_temperature, 2) AS temperature_change
FROM gold AS today
LEFT JOIN gold AS yesterday ON yesterday.city = today.city AND yesterday.day = today.day - 1

-- The held-out days whose mean temperature is predicted, with what it was on the day and on the one before.
WITH complete AS (
    SELECT city, day, avg(temperature_2m) AS temperature
    FROM {{silver_upsert_latest}}
    WHERE epoch_us(date) % 3600000000 = 0 AND temperature_2m BETWEEN -50 AND 60
    GROUP BY city, day
    HAVING count(*) = 24
)
SELECT today.city, today.day, today.temperature AS actual_temperature, yesterday.temperature AS previous_temperature
FROM complete AS today
JOIN complete AS yesterday ON yesterday.city = today.city AND yesterday.day = today.day - 1
WHERE today.day >= DATE '2024-02-15'

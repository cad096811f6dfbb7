-- Each city day's last seven calendar days.
WITH gold AS {{gold_daily}}
SELECT
    today.city,
    today.day,
    count(*) AS days_present,
    avg(CAST(round(week.avg_temperature * 100) AS BIGINT)) / 100 AS avg_temperature_7d,
    max(week.max_temperature) AS max_temperature_7d,
    sum(CAST(round(week.total_precipitation * 100) AS BIGINT)) / 100 AS total_precipitation_7d
FROM gold AS today
JOIN gold AS week ON week.city = today.city AND week.day BETWEEN today.day - 6 AND today.day
GROUP BY today.city, today.day

-- Gold per city and month, with subtotals and a grand total.
SELECT
    city,
    month_start,
    count(*) AS city_days,
    count(*) FILTER (total_precipitation > 0) AS wet_days,
    avg(CAST(round(avg_temperature * 100) AS BIGINT)) / 100 AS avg_temperature,
    min(min_temperature) AS min_temperature,
    max(max_temperature) AS max_temperature,
    sum(CAST(round(total_precipitation * 100) AS BIGINT)) / 100 AS total_precipitation,
    CAST(sum(extreme_weather_hours) AS BIGINT) AS extreme_weather_hours
FROM (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month_start FROM {{gold_daily}})
GROUP BY CUBE (city, month_start)
HAVING count(*) > 0

-- The listed cities and UTC days with fewer than 24 hours.
SELECT city, day AS target_day, count(DISTINCT hour) AS hours_present, endpoint
FROM (SELECT city, day, endpoint FROM locations, {{span_days}})
LEFT JOIN (
    SELECT city, CAST(timezone('UTC', date) AS DATE) AS day, hour(timezone('UTC', date)) AS hour FROM weather_raw
) USING (city, day)
GROUP BY city, day, endpoint
HAVING hours_present < 24

-- Gold once the variants of listed names are refiled.
WITH silver AS (
    SELECT readings.* REPLACE (coalesce(likely_city, readings.city) AS city), likely_city
    FROM {{silver_transform}} AS readings LEFT JOIN {{unlisted_city_names}} AS names ON readings.city = names.city
)
SELECT *
FROM {{summarised}}
JOIN (SELECT city, day, count(likely_city) AS refiled_rows FROM silver GROUP BY city, day) USING (city, day)

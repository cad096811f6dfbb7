-- The dashboard's cards per city.
SELECT
    city,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS day_count,
    max(max_temperature) AS peak_temperature,
    min(min_temperature) AS min_temperature,
    max(max_uv_index) AS max_uv_index
FROM {{gold_daily}}
GROUP BY city

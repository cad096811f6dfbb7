-- How each city's readings divide among the labels.
WITH readings AS {{silver_upsert_latest}}
SELECT
    city,
    category,
    label,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY city, category) AS share,
    count(*) - count(value) AS from_missing
FROM (
    SELECT city, 'heat' AS category, heat_category AS label, temperature_2m AS value FROM readings
    UNION ALL
    SELECT city, 'rain', rain_category, precipitation FROM readings
    UNION ALL
    SELECT city, 'wind', wind_category, wind_speed_10m FROM readings
)
GROUP BY city, category, label

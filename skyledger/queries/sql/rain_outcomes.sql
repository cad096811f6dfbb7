-- The held-out readings for which rain is predicted, with whether there was any three hours later.
WITH readings AS (SELECT * FROM {{silver_upsert_latest}} WHERE precipitation IS NOT NULL)
SELECT earlier.city, earlier.date, later.precipitation > 0 AS will_rain
FROM readings AS earlier
JOIN readings AS later ON later.city = earlier.city AND later.date = earlier.date + INTERVAL 3 HOUR
WHERE earlier.day >= DATE '2024-02-15'

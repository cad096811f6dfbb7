-- The held-out temperatures that are corrected for bias, with the archive's where it has a plausible one.
SELECT city, date, temperature_2m AS stored_temperature, archive_temperature
FROM {{silver_upsert_latest}}
LEFT JOIN (
    SELECT city, date, archive_temperature FROM {{archive_pairs}} WHERE archive_temperature BETWEEN -50 AND 60
) USING (city, date)
WHERE temperature_2m BETWEEN -50 AND 60 AND day >= DATE '2024-02-15' AND city IN (SELECT city FROM locations)

-- Temperatures more than three standard deviations from their city's at that hour of the day.
SELECT
    city, date, temperature_2m,
    avg(CAST(round(temperature_2m * 100) AS BIGINT)) OVER peers / 100 AS usual_temperature,
    (temperature_2m - usual_temperature) / stddev_samp(temperature_2m) OVER peers AS z_score
FROM {{silver_upsert_latest}}
WHERE temperature_2m BETWEEN -50 AND 60
WINDOW peers AS (PARTITION BY city, hour(timezone('UTC', date)))
QUALIFY min(temperature_2m) OVER peers < max(temperature_2m) OVER peers AND round(abs(z_score), 11) > 3

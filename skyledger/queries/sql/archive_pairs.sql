-- Current readings beside the archive's for the same city and time.
WITH raw AS (
    SELECT *, answer_id AS id
    FROM {{block_readings}}
    WHERE endpoint = 'archive'
    QUALIFY answer_id = max(answer_id) OVER (PARTITION BY city, date)
)
SELECT
    stored.*,
    archive.temperature_2m AS archive_temperature,
    archive.precipitation AS archive_precipitation,
    archive.wind_speed_10m AS archive_wind_speed
FROM {{silver_upsert_latest}} AS stored
JOIN {{cleaned}} AS archive USING (city, date)

-- Each city's runs of extreme readings at most one hour apart.
WITH extreme AS (
    SELECT *, epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY city ORDER BY date) AS pause_us
    FROM {{silver_upsert_latest}}
    WHERE is_extreme_weather
)
SELECT
    city,
    min(date) AS started_at,
    max(date) AS ended_at,
    count(*) AS readings,
    coalesce(sum(CAST(round(precipitation * 100) AS BIGINT)), 0) / 100 AS total_precipitation,
    max(wind_gusts_10m) AS max_wind_gusts
FROM (
    SELECT *, count(*) FILTER (pause_us > 3600000000) OVER (PARTITION BY city ORDER BY date) AS episode
    FROM extreme
)
GROUP BY city, episode

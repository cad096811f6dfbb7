-- Each listed city's runs of missing hours.
WITH present AS (SELECT DISTINCT city, CAST(floor(epoch(date) / 3600) AS BIGINT) AS hour FROM weather_raw),
span AS (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM present),
absent AS (SELECT city, hour FROM locations, span EXCEPT FROM present)
SELECT
    city,
    to_timestamp(min(hour) * 3600) AS gap_start,
    to_timestamp((max(hour) + 1) * 3600) AS gap_end,
    count(*) AS missing_hours
FROM (SELECT *, hour - row_number() OVER (PARTITION BY city ORDER BY hour) AS run FROM absent)
GROUP BY city, run

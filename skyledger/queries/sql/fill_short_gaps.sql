-- Straight-line temperatures for holes of up to three hours.
WITH anchors AS (
    SELECT
        city,
        CAST(floor(epoch(date) / 3600) AS BIGINT) AS hour,
        temperature_2m AS earlier,
        lead(temperature_2m) OVER series AS later,
        CAST((epoch(lead(date) OVER series) - epoch(date)) / 3600 AS INTEGER) AS apart
    FROM {{silver_upsert_latest}}
    WHERE epoch_us(date) % 3600000000 = 0 AND temperature_2m BETWEEN -50 AND 60
    WINDOW series AS (PARTITION BY city ORDER BY date)
)
SELECT
    city,
    to_timestamp((hour + step) * 3600) AS date,
    round(earlier + (later - earlier) * step / apart, 4) AS temperature_2m,
    apart - 1 AS gap_hours
FROM (SELECT *, unnest(range(1, apart)) AS step FROM anchors WHERE apart BETWEEN 2 AND 4)

-- Each city's wind by sector and strength.
SELECT
    city,
    CASE
        WHEN wind_direction_10m < 22.5 THEN 'N'
        WHEN wind_direction_10m < 67.5 THEN 'NE'
        WHEN wind_direction_10m < 112.5 THEN 'E'
        WHEN wind_direction_10m < 157.5 THEN 'SE'
        WHEN wind_direction_10m < 202.5 THEN 'S'
        WHEN wind_direction_10m < 247.5 THEN 'SW'
        WHEN wind_direction_10m < 292.5 THEN 'W'
        WHEN wind_direction_10m < 337.5 THEN 'NW'
        ELSE 'N'
    END AS sector,
    wind_category,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM {{silver_upsert_latest}}
WHERE wind_speed_10m IS NOT NULL AND wind_direction_10m BETWEEN 0 AND 360
GROUP BY city, sector, wind_category

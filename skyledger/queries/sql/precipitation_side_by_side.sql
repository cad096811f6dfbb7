-- Daily precipitation of the chosen cities as columns.
SELECT
    day,
    max(total_precipitation) FILTER (city = 'Velmora') AS velmora,
    max(total_precipitation) FILTER (city = 'Kestwick') AS kestwick,
    max(total_precipitation) FILTER (city = 'Orsavel') AS orsavel,
    max(total_precipitation) FILTER (city = 'New Tamsel') AS new_tamsel,
    max(total_precipitation) FILTER (city = 'Zurámbe') AS zurambe,
    avg(CAST(round(total_precipitation * 100) AS BIGINT))
        FILTER (city NOT IN ('Velmora', 'Kestwick', 'Orsavel', 'New Tamsel', 'Zurámbe')) / 100 AS others_mean
FROM {{gold_daily}}
GROUP BY day

-- Each city's daily precipitation against all cities.
SELECT
    day, city, total_precipitation,
    avg(CAST(round(total_precipitation * 100) AS BIGINT)) OVER (PARTITION BY day) / 100 AS all_city_mean,
    rank() OVER (PARTITION BY day ORDER BY total_precipitation DESC) AS wet_rank
FROM {{gold_daily}}

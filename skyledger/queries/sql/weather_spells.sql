-- Each city's dry, wet and hot spells of three days or more.
WITH gold AS {{gold_daily}},
kinds AS (
    SELECT city, day, 'dry' AS kind FROM gold WHERE max_precipitation <= 0
    UNION ALL
    SELECT city, day, 'wet' FROM gold WHERE max_precipitation > 0
    UNION ALL
    SELECT city, day, 'hot' FROM gold WHERE max_temperature >= 32
)
SELECT city, kind, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY city, kind ORDER BY day) AS INTEGER) AS run FROM kinds)
GROUP BY city, kind, run
HAVING count(*) >= 3

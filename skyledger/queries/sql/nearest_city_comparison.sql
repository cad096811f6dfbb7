-- Each city against its nearest neighbour, found here by comparing all pairs.
WITH gold AS {{gold_daily}},
nearest AS (
    SELECT here.city, there.city AS neighbour, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(there.latitude - here.latitude) / 2), 2)
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * pow(sin(radians(there.longitude - here.longitude) / 2), 2)
    ))) AS distance_km
    FROM locations AS here
    JOIN locations AS there ON there.city <> here.city
    QUALIFY row_number() OVER (PARTITION BY here.city ORDER BY round(distance_km, 8), there.city) = 1
)
SELECT
    listed.city,
    neighbour,
    distance_km,
    count(own.avg_temperature - theirs.avg_temperature) AS shared_days,
    avg(abs(own.avg_temperature - theirs.avg_temperature)) AS mean_abs_difference
FROM locations AS listed
LEFT JOIN nearest ON nearest.city = listed.city
LEFT JOIN gold AS own ON own.city = listed.city
LEFT JOIN gold AS theirs ON theirs.city = neighbour AND theirs.day = own.day
GROUP BY listed.city, neighbour, distance_km

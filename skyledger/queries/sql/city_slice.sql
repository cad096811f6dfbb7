-- The dashboard under each saved selection of cities.
WITH slices AS (SELECT * FROM (SELECT DISTINCT * FROM city_selections) JOIN {{gold_daily}} USING (city))
SELECT *
FROM (
    SELECT
        selection_id,
        day,
        count(*) AS city_count,
        avg(CAST(round(avg_temperature * 100) AS BIGINT)) / 100 AS avg_temperature,
        avg(CAST(round(total_precipitation * 100) AS BIGINT)) / 100 AS avg_precipitation
    FROM slices
    GROUP BY selection_id, day
)
JOIN (
    SELECT
        selection_id,
        max(max_temperature) AS peak_temperature,
        min(min_temperature) AS min_temperature,
        max(max_uv_index) AS max_uv_index
    FROM slices
    GROUP BY selection_id
) USING (selection_id)

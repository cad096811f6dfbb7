-- The dashboard's cards over all cities.
SELECT
    max(max_temperature) AS peak_temperature,
    min(min_temperature) AS min_temperature,
    max(max_uv_index) AS max_uv_index
FROM {{gold_daily}}

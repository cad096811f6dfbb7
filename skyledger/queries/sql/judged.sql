-- The rows of `answers`, which the enclosing statement defines, with the reason why each cannot be loaded.
SELECT *, CASE
    WHEN city IS NULL THEN 'unknown_location'
    WHEN NOT coalesce(interval_s > 0 AND end_s > start_s, false) THEN 'bad_axis'
    WHEN list_count(arrays) < 13 THEN 'missing_measure'
    WHEN len(list_filter(arrays, lambda one: len(one) <> ceil((end_s - start_s) / interval_s))) > 0
        THEN 'wrong_length'
END AS reason
FROM (
    SELECT *, [
        temperature_2m, relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation,
        rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover
    ] AS arrays
    FROM answers
)

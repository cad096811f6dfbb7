-- What each landed payload holds.
WITH payloads AS (
    SELECT *, [
        temperature_2m, relative_humidity_2m, apparent_temperature, precipitation_probability, precipitation,
        rain, wind_speed_10m, wind_direction_10m, wind_gusts_10m, weather_code, visibility, uv_index, cloud_cover
    ] AS arrays
    FROM {{parsed_payloads}}
)
SELECT
    payload_id, fetched_at, location_idx, city, state, start_s, end_s, interval_s,
    CASE WHEN state = 'block' THEN CAST(list_count(arrays) AS INTEGER) END AS measures_found,
    CASE WHEN state = 'block' THEN list_count(flatten(arrays)) END AS values_found
FROM payloads

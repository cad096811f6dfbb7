-- Each landed payload once, with its state and, for a block, its axis and arrays.
WITH documents AS (
    SELECT DISTINCT payload_id, fetched_at, location_idx, CASE WHEN json_valid(body) THEN body END AS document
    FROM forecast_payloads
),
states AS (
    SELECT *, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(document, '$.start_s') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'unreadable'
        WHEN json_type(document, '$.end_s') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'unreadable'
        WHEN json_type(document, '$.interval_s') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'unreadable'
        WHEN json_type(document, '$.hourly') NOT IN ('OBJECT', 'NULL') THEN 'unreadable'
        WHEN len(list_filter([
            'temperature_2m', 'relative_humidity_2m', 'apparent_temperature', 'precipitation_probability',
            'precipitation', 'rain', 'wind_speed_10m', 'wind_direction_10m', 'wind_gusts_10m', 'weather_code',
            'visibility', 'uv_index', 'cloud_cover'
        ], lambda measure:
            json_type(document, '$.hourly.' || measure) NOT IN ('ARRAY', 'NULL')
            OR NOT list_has_all(
                ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                json_type(json_extract(document, '$.hourly.' || measure), '$[*]')
            )
        )) > 0 THEN 'unreadable'
        WHEN CAST(json_extract(document, '$.error') AS VARCHAR) = 'true' THEN 'refused'
        ELSE 'block'
    END AS state
    FROM documents
)
SELECT
    payload_id, fetched_at, location_idx, city, state,
    CAST(block -> '$.start_s' AS BIGINT) AS start_s,
    CAST(block -> '$.end_s' AS BIGINT) AS end_s,
    CAST(block -> '$.interval_s' AS BIGINT) AS interval_s,
    CAST(block -> '$.hourly.temperature_2m' AS DOUBLE[]) AS temperature_2m,
    CAST(block -> '$.hourly.relative_humidity_2m' AS DOUBLE[]) AS relative_humidity_2m,
    CAST(block -> '$.hourly.apparent_temperature' AS DOUBLE[]) AS apparent_temperature,
    CAST(block -> '$.hourly.precipitation_probability' AS DOUBLE[]) AS precipitation_probability,
    CAST(block -> '$.hourly.precipitation' AS DOUBLE[]) AS precipitation,
    CAST(block -> '$.hourly.rain' AS DOUBLE[]) AS rain,
    CAST(block -> '$.hourly.wind_speed_10m' AS DOUBLE[]) AS wind_speed_10m,
    CAST(block -> '$.hourly.wind_direction_10m' AS DOUBLE[]) AS wind_direction_10m,
    CAST(block -> '$.hourly.wind_gusts_10m' AS DOUBLE[]) AS wind_gusts_10m,
    CAST(block -> '$.hourly.weather_code' AS DOUBLE[]) AS weather_code,
    CAST(block -> '$.hourly.visibility' AS DOUBLE[]) AS visibility,
    CAST(block -> '$.hourly.uv_index' AS DOUBLE[]) AS uv_index,
    CAST(block -> '$.hourly.cloud_cover' AS DOUBLE[]) AS cloud_cover
FROM (SELECT *, CASE WHEN state = 'block' THEN document END AS block FROM states)
LEFT JOIN locations USING (location_idx)

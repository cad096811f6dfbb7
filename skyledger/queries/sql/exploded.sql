-- One row per time step of each good row of `answers`, which the enclosing statement defines.
SELECT
    answer_id, ingested_at, target_day, endpoint, city,
    to_timestamp(start_s + (step - 1) * interval_s) AS date,
    if(isnan(temperature_2m[step]), NULL, temperature_2m[step]) AS temperature_2m,
    if(isnan(relative_humidity_2m[step]), NULL, relative_humidity_2m[step]) AS relative_humidity_2m,
    if(isnan(apparent_temperature[step]), NULL, apparent_temperature[step]) AS apparent_temperature,
    if(isnan(precipitation_probability[step]), NULL, precipitation_probability[step]) AS precipitation_probability,
    if(isnan(precipitation[step]), NULL, precipitation[step]) AS precipitation,
    if(isnan(rain[step]), NULL, rain[step]) AS rain,
    if(isnan(wind_speed_10m[step]), NULL, wind_speed_10m[step]) AS wind_speed_10m,
    if(isnan(wind_direction_10m[step]), NULL, wind_direction_10m[step]) AS wind_direction_10m,
    if(isnan(wind_gusts_10m[step]), NULL, wind_gusts_10m[step]) AS wind_gusts_10m,
    if(isnan(weather_code[step]), NULL, weather_code[step]) AS weather_code,
    if(isnan(visibility[step]), NULL, visibility[step]) AS visibility,
    if(isnan(uv_index[step]), NULL, uv_index[step]) AS uv_index,
    if(isnan(cloud_cover[step]), NULL, cloud_cover[step]) AS cloud_cover
FROM (SELECT *, generate_subscripts(temperature_2m, 1) AS step FROM {{judged}} WHERE reason IS NULL)

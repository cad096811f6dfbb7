-- Physically impossible readings per ingest day and rule.
SELECT ingest_day, rule, count(violated) AS rows_judged, count(*) FILTER (violated) AS violations
FROM {{silver_transform}},
LATERAL (VALUES
    ('negative_precipitation', precipitation < 0),
    ('rain_above_precipitation', rain > precipitation),
    ('gusts_below_wind', wind_gusts_10m < wind_speed_10m),
    ('direction_off_compass', wind_direction_10m < 0 OR wind_direction_10m > 360),
    ('humidity_not_a_percentage', relative_humidity_2m < 0 OR relative_humidity_2m > 100),
    ('cloud_cover_not_a_percentage', cloud_cover < 0 OR cloud_cover > 100),
    ('code_off_scale', weather_code < 0 OR weather_code > 99)
) AS rules(rule, violated)
GROUP BY ingest_day, rule
